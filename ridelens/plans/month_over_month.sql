WITH monthly AS (
  SELECT CAST(date_trunc('month', ride_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS trips
  FROM ride_mart WHERE ride_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1
), ranked AS (
  SELECT month, trips, row_number() OVER (ORDER BY month DESC) AS rn FROM monthly
), one AS (
  SELECT
    max(month) FILTER (WHERE rn = 1) AS curr_month, max(trips) FILTER (WHERE rn = 1) AS curr_trips,
    max(month) FILTER (WHERE rn = 2) AS prev_month, max(trips) FILTER (WHERE rn = 2) AS prev_trips
  FROM ranked
)
SELECT curr_month, curr_trips, prev_month, prev_trips, curr_trips - prev_trips AS delta_trips,
  CAST(curr_trips - prev_trips AS DOUBLE) / NULLIF(prev_trips, 0) AS pct_change,
  coalesce(printf('%.1f', CAST(curr_trips - prev_trips AS DOUBLE) / NULLIF(prev_trips, 0) * 100) || '%', 'N/A') AS change_label,
  format('{:,}', curr_trips - prev_trips) || ' trips' AS delta_label
FROM one
