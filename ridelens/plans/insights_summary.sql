WITH sel AS (SELECT * FROM ride_mart WHERE ride_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND member_casual IS NOT NULL AND rideable_type IS NOT NULL),
by_bike AS (SELECT rideable_type, count(*) AS c FROM sel GROUP BY rideable_type),
top AS (SELECT rideable_type, c FROM by_bike ORDER BY c DESC, rideable_type ASC NULLS LAST LIMIT 1)
SELECT
  CAST(count(*) AS BIGINT) AS trips,
  CAST(sum(ride_duration_sec) AS DOUBLE) / NULLIF(count(ride_duration_sec), 0) AS avg_dur,
  CAST(count(*) FILTER (WHERE member_casual = 'member') AS DOUBLE) / NULLIF(count(*), 0) AS member_share,
  CAST(count(*) FILTER (WHERE isodow(ride_date) IN (6, 7)) AS DOUBLE) / NULLIF(count(*), 0) AS weekend_share,
  (SELECT rideable_type FROM top) AS top_bike_type,
  (SELECT CAST(c AS BIGINT) FROM top) AS top_bike_trips
FROM sel
HAVING count(*) > 0
