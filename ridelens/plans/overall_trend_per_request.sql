WITH r AS (SELECT * FROM panel_requests WHERE start_date <= end_date),
dated AS (SELECT r.request_id, m.* FROM r JOIN ride_mart m ON m.ride_date BETWEEN r.start_date AND r.end_date),
monthly AS (SELECT request_id, CAST(date_trunc('month', ride_date) AS DATE) AS month, count(*) AS trips FROM dated GROUP BY 1, 2),
t AS (
  SELECT m.request_id, CAST(arg_min(trips, month) AS BIGINT) AS first_trips, CAST(arg_max(trips, month) AS BIGINT) AS last_trips
  FROM monthly m JOIN r ON r.request_id = m.request_id WHERE r.end_date - r.start_date >= 60 GROUP BY 1
)
SELECT request_id, first_trips, last_trips, last_trips - first_trips AS delta,
  CASE WHEN last_trips > first_trips THEN 'increased' WHEN last_trips < first_trips THEN 'decreased' ELSE 'stayed flat' END AS direction
FROM t
