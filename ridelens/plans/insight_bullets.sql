WITH s AS (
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
), t AS (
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
), b AS (
  SELECT 0 AS position, 'Total trips in selected period: **' || format('{:,}', trips) || '**.' AS bullet FROM s
  UNION ALL SELECT 1, 'Average trip duration: **' || printf('%.1f', avg_dur / 60) || ' minutes**.' FROM s
  UNION ALL SELECT 2, 'Rider mix: **' || printf('%.1f', member_share * 100) || '% members** (and '
    || printf('%.1f', 100 - member_share * 100) || '% casual).' FROM s
  UNION ALL SELECT 3, 'Trip timing: **' || printf('%.1f', weekend_share * 100) || '%** of trips occur on weekends.' FROM s
  UNION ALL SELECT 4, 'Most used bike type: **' || top_bike_type || '** with **' || format('{:,}', top_bike_trips) || '** trips.' FROM s
  UNION ALL SELECT 5, 'Overall trend: trips **' || direction || '** from first to last month (Δ ' || format('{:,}', delta) || ').'
    FROM t WHERE EXISTS (SELECT 1 FROM s)
)
SELECT CAST(position AS INTEGER) AS position, bullet FROM b WHERE bullet IS NOT NULL
