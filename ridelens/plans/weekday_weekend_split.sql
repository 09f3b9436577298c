WITH c AS (
  SELECT CASE WHEN isodow(ride_date) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type, count(*) AS n
  FROM (SELECT * FROM ride_mart WHERE ride_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND member_casual IS NOT NULL AND rideable_type IS NOT NULL) GROUP BY 1
)
SELECT day_type, CAST(n AS BIGINT) AS trip_count,
  CAST(((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) AS DOUBLE) / 100 AS pct_share
FROM c
