SELECT ride_id, CAST(started_at AS DATE) AS ride_date, started_at, ended_at, member_casual, rideable_type,
  start_station_id, start_station_name, end_station_id, end_station_name,
  CAST(trunc((epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0) AS BIGINT) AS ride_duration_sec, source_file FROM (SELECT NULLIF(trim(ride_id), '') AS ride_id, CASE WHEN regexp_full_match(trim(started_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(trim(started_at) AS TIMESTAMP) END AS started_at, CASE WHEN regexp_full_match(trim(ended_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(trim(ended_at) AS TIMESTAMP) END AS ended_at,
  NULLIF(trim(member_casual), '') AS member_casual, NULLIF(trim(rideable_type), '') AS rideable_type,
  NULLIF(trim(start_station_id), '') AS start_station_id, NULLIF(trim(start_station_name), '') AS start_station_name,
  NULLIF(trim(end_station_id), '') AS end_station_id, NULLIF(trim(end_station_name), '') AS end_station_name,
  source_file, file_modified_at FROM (SELECT l.* FROM ride_landing l JOIN (SELECT source_file, max(file_modified_at) AS m FROM ride_landing GROUP BY 1) c ON l.source_file = c.source_file AND l.file_modified_at = c.m)) WHERE started_at IS NOT NULL
