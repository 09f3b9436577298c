WITH c AS (
  SELECT month, CASE WHEN isodow(ride_date) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type, count(*) AS n
  FROM (SELECT *, CAST(date_trunc('month', ride_date) AS DATE) AS month FROM ride_mart WHERE member_casual IS NOT NULL AND rideable_type IS NOT NULL) GROUP BY 1, 2
)
SELECT month, day_type, CAST(n AS BIGINT) AS trip_count,
  CAST(((20000 * n + sum(n) OVER (PARTITION BY month)) // (2 * sum(n) OVER (PARTITION BY month))) AS DOUBLE) / 100 AS pct_share
FROM c
