WITH loaded AS (SELECT * FROM ride_mart WHERE source_file NOT IN (SELECT DISTINCT source_file FROM ride_landing) UNION ALL SELECT ride_id, CAST(started_at AS DATE) AS ride_date, started_at, ended_at, member_casual, rideable_type,
  start_station_id, start_station_name, end_station_id, end_station_name,
  CAST(trunc((epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0) AS BIGINT) AS ride_duration_sec, source_file FROM (SELECT NULLIF(trim(ride_id), '') AS ride_id, CASE WHEN regexp_full_match(trim(started_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(trim(started_at) AS TIMESTAMP) END AS started_at, CASE WHEN regexp_full_match(trim(ended_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(trim(ended_at) AS TIMESTAMP) END AS ended_at,
  NULLIF(trim(member_casual), '') AS member_casual, NULLIF(trim(rideable_type), '') AS rideable_type,
  NULLIF(trim(start_station_id), '') AS start_station_id, NULLIF(trim(start_station_name), '') AS start_station_name,
  NULLIF(trim(end_station_id), '') AS end_station_id, NULLIF(trim(end_station_name), '') AS end_station_name,
  source_file, file_modified_at FROM (SELECT l.* FROM ride_landing l JOIN (SELECT source_file, max(file_modified_at) AS m FROM ride_landing GROUP BY 1) c ON l.source_file = c.source_file AND l.file_modified_at = c.m)) WHERE started_at IS NOT NULL),
changed AS (WITH names AS (SELECT DISTINCT source_file FROM ride_landing),
before AS (
  SELECT ride_date, count(*) AS rows_before,
    count(*) FILTER (WHERE source_file IN (SELECT source_file FROM names)) AS replaced
  FROM ride_mart GROUP BY 1
),
new AS (SELECT ride_date, count(*) AS n FROM (SELECT ride_id, CAST(started_at AS DATE) AS ride_date, started_at, ended_at, member_casual, rideable_type,
  start_station_id, start_station_name, end_station_id, end_station_name,
  CAST(trunc((epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0) AS BIGINT) AS ride_duration_sec, source_file FROM (SELECT NULLIF(trim(ride_id), '') AS ride_id, CASE WHEN regexp_full_match(trim(started_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(trim(started_at) AS TIMESTAMP) END AS started_at, CASE WHEN regexp_full_match(trim(ended_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(trim(ended_at) AS TIMESTAMP) END AS ended_at,
  NULLIF(trim(member_casual), '') AS member_casual, NULLIF(trim(rideable_type), '') AS rideable_type,
  NULLIF(trim(start_station_id), '') AS start_station_id, NULLIF(trim(start_station_name), '') AS start_station_name,
  NULLIF(trim(end_station_id), '') AS end_station_id, NULLIF(trim(end_station_name), '') AS end_station_name,
  source_file, file_modified_at FROM (SELECT l.* FROM ride_landing l JOIN (SELECT source_file, max(file_modified_at) AS m FROM ride_landing GROUP BY 1) c ON l.source_file = c.source_file AND l.file_modified_at = c.m)) WHERE started_at IS NOT NULL) GROUP BY 1)
SELECT coalesce(b.ride_date, n.ride_date) AS ride_date, CAST(coalesce(b.rows_before, 0) AS BIGINT) AS rows_before,
  CAST(coalesce(b.rows_before, 0) - coalesce(b.replaced, 0) + coalesce(n.n, 0) AS BIGINT) AS rows_after
FROM before b FULL JOIN new n ON b.ride_date = n.ride_date
WHERE coalesce(b.replaced, 0) > 0 OR coalesce(n.n, 0) > 0),
r AS (SELECT * FROM panel_requests WHERE start_date <= end_date),
before AS (SELECT r.request_id, count(*) AS n FROM r JOIN ride_mart m ON m.ride_date BETWEEN r.start_date AND r.end_date
  WHERE (CASE WHEN r.rider_types IS NULL THEN m.member_casual IS NOT NULL WHEN len(r.rider_types) = 0 THEN true
    ELSE coalesce(list_contains(r.rider_types, m.member_casual), false) END)
  AND (CASE WHEN r.bike_types IS NULL THEN m.rideable_type IS NOT NULL WHEN len(r.bike_types) = 0 THEN true
    ELSE coalesce(list_contains(r.bike_types, m.rideable_type), false) END) GROUP BY 1),
after AS (SELECT r.request_id, count(*) AS n FROM r JOIN loaded m ON m.ride_date BETWEEN r.start_date AND r.end_date
  WHERE (CASE WHEN r.rider_types IS NULL THEN m.member_casual IS NOT NULL WHEN len(r.rider_types) = 0 THEN true
    ELSE coalesce(list_contains(r.rider_types, m.member_casual), false) END)
  AND (CASE WHEN r.bike_types IS NULL THEN m.rideable_type IS NOT NULL WHEN len(r.bike_types) = 0 THEN true
    ELSE coalesce(list_contains(r.bike_types, m.rideable_type), false) END) GROUP BY 1)
SELECT r.request_id, EXISTS (SELECT 1 FROM changed c WHERE c.ride_date BETWEEN r.start_date AND r.end_date) AS stale,
  CAST(coalesce(before.n, 0) AS BIGINT) AS trips_before, CAST(coalesce(after.n, 0) AS BIGINT) AS trips_after
FROM r LEFT JOIN before ON before.request_id = r.request_id LEFT JOIN after ON after.request_id = r.request_id
