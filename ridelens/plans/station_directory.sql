WITH latest AS (
  SELECT * FROM ride_landing QUALIFY file_modified_at = max(file_modified_at) OVER (PARTITION BY source_file)
), ends AS (
  SELECT start_station_id AS id, start_station_name AS name, start_lat AS lat, start_lng AS lng FROM latest
  UNION ALL SELECT end_station_id, end_station_name, end_lat, end_lng FROM latest
), typed AS (
  SELECT nullif(regexp_replace(id, '^\s+|\s+$', '', 'g'), '') AS id, nullif(regexp_replace(name, '^\s+|\s+$', '', 'g'), '') AS name,
    CASE WHEN regexp_full_match(trim(lat), '-?[0-9]+(\.[0-9]+)?') AND abs(lat::DOUBLE) <= 90 THEN lat::DOUBLE END AS lat,
    CASE WHEN regexp_full_match(trim(lng), '-?[0-9]+(\.[0-9]+)?') AND abs(lng::DOUBLE) <= 180 THEN lng::DOUBLE END AS lng
  FROM ends
), names AS (
  SELECT id, name, count(*) AS n FROM typed WHERE name IS NOT NULL GROUP BY id, name QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, name) = 1
)
SELECT t.id AS station_id, any_value(n.name) AS station_name,
  median(lat) FILTER (NOT coalesce(lat = 0 AND lng = 0, false)) AS lat, median(lng) FILTER (NOT coalesce(lat = 0 AND lng = 0, false)) AS lng,
  count(*) AS sightings
FROM typed t LEFT JOIN names n ON n.id = t.id WHERE t.id IS NOT NULL GROUP BY t.id
