WITH monthly AS (
  SELECT date_trunc('month', ride_date) AS month, count(*) AS trips
  FROM ride_mart WHERE ride_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1
), t AS (
  SELECT CAST(arg_min(trips, month) AS BIGINT) AS first_trips, CAST(arg_max(trips, month) AS BIGINT) AS last_trips
  FROM monthly HAVING count(*) > 0
)
SELECT first_trips, last_trips, last_trips - first_trips AS delta,
  CASE WHEN last_trips > first_trips THEN 'increased' WHEN last_trips < first_trips THEN 'decreased' ELSE 'stayed flat' END AS direction
FROM t
