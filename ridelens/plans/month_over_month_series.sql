WITH monthly AS (
  SELECT CAST(date_trunc('month', ride_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS trips FROM ride_mart GROUP BY 1
), l AS (
  SELECT month, trips, lag(month) OVER (ORDER BY month) AS prev_month, lag(trips) OVER (ORDER BY month) AS prev_trips FROM monthly
)
SELECT month, trips, prev_month, prev_trips, trips - prev_trips AS delta_trips,
  CAST(trips - prev_trips AS DOUBLE) / NULLIF(prev_trips, 0) AS pct_change
FROM l
