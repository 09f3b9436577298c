WITH d AS (
  SELECT source_file, file_modified_at, lag(file_modified_at) OVER (PARTITION BY source_file ORDER BY file_modified_at) AS previous
  FROM (SELECT DISTINCT source_file, file_modified_at FROM ride_landing)
), compared AS (
  SELECT DISTINCT d.source_file, d.file_modified_at, r.file_modified_at = d.file_modified_at AS later, r.ride_id, r.rideable_type, r.started_at, r.ended_at, r.start_station_name, r.start_station_id, r.end_station_name, r.end_station_id, r.start_lat, r.start_lng, r.end_lat, r.end_lng, r.member_casual
  FROM d JOIN ride_landing r ON r.source_file = d.source_file AND r.file_modified_at IN (d.file_modified_at, d.previous)
  WHERE d.previous IS NOT NULL
), rides AS (
  SELECT source_file, file_modified_at, ride_id, bool_or(later) AS in_later, bool_or(NOT later) AS in_earlier,
    list_sort(list(to_json(c)::VARCHAR) FILTER (later)) AS later_rows, list_sort(list(to_json(c)::VARCHAR) FILTER (NOT later)) AS earlier_rows,
    [CASE WHEN list_sort(list(DISTINCT coalesce(end_lat, chr(1))) FILTER (later)) IS DISTINCT FROM
      list_sort(list(DISTINCT coalesce(end_lat, chr(1))) FILTER (NOT later)) THEN 'end_lat' END,
    CASE WHEN list_sort(list(DISTINCT coalesce(end_lng, chr(1))) FILTER (later)) IS DISTINCT FROM
      list_sort(list(DISTINCT coalesce(end_lng, chr(1))) FILTER (NOT later)) THEN 'end_lng' END,
    CASE WHEN list_sort(list(DISTINCT coalesce(end_station_id, chr(1))) FILTER (later)) IS DISTINCT FROM
      list_sort(list(DISTINCT coalesce(end_station_id, chr(1))) FILTER (NOT later)) THEN 'end_station_id' END,
    CASE WHEN list_sort(list(DISTINCT coalesce(end_station_name, chr(1))) FILTER (later)) IS DISTINCT FROM
      list_sort(list(DISTINCT coalesce(end_station_name, chr(1))) FILTER (NOT later)) THEN 'end_station_name' END,
    CASE WHEN list_sort(list(DISTINCT coalesce(ended_at, chr(1))) FILTER (later)) IS DISTINCT FROM
      list_sort(list(DISTINCT coalesce(ended_at, chr(1))) FILTER (NOT later)) THEN 'ended_at' END,
    CASE WHEN list_sort(list(DISTINCT coalesce(member_casual, chr(1))) FILTER (later)) IS DISTINCT FROM
      list_sort(list(DISTINCT coalesce(member_casual, chr(1))) FILTER (NOT later)) THEN 'member_casual' END,
    CASE WHEN list_sort(list(DISTINCT coalesce(rideable_type, chr(1))) FILTER (later)) IS DISTINCT FROM
      list_sort(list(DISTINCT coalesce(rideable_type, chr(1))) FILTER (NOT later)) THEN 'rideable_type' END,
    CASE WHEN list_sort(list(DISTINCT coalesce(start_lat, chr(1))) FILTER (later)) IS DISTINCT FROM
      list_sort(list(DISTINCT coalesce(start_lat, chr(1))) FILTER (NOT later)) THEN 'start_lat' END,
    CASE WHEN list_sort(list(DISTINCT coalesce(start_lng, chr(1))) FILTER (later)) IS DISTINCT FROM
      list_sort(list(DISTINCT coalesce(start_lng, chr(1))) FILTER (NOT later)) THEN 'start_lng' END,
    CASE WHEN list_sort(list(DISTINCT coalesce(start_station_id, chr(1))) FILTER (later)) IS DISTINCT FROM
      list_sort(list(DISTINCT coalesce(start_station_id, chr(1))) FILTER (NOT later)) THEN 'start_station_id' END,
    CASE WHEN list_sort(list(DISTINCT coalesce(start_station_name, chr(1))) FILTER (later)) IS DISTINCT FROM
      list_sort(list(DISTINCT coalesce(start_station_name, chr(1))) FILTER (NOT later)) THEN 'start_station_name' END,
    CASE WHEN list_sort(list(DISTINCT coalesce(started_at, chr(1))) FILTER (later)) IS DISTINCT FROM
      list_sort(list(DISTINCT coalesce(started_at, chr(1))) FILTER (NOT later)) THEN 'started_at' END] AS columns
  FROM (SELECT *, struct_pack(ride_id := ride_id, rideable_type := rideable_type, started_at := started_at, ended_at := ended_at, start_station_name := start_station_name, start_station_id := start_station_id, end_station_name := end_station_name, end_station_id := end_station_id, start_lat := start_lat, start_lng := start_lng, end_lat := end_lat, end_lng := end_lng, member_casual := member_casual) AS c FROM compared)
  GROUP BY ALL
)
SELECT source_file, file_modified_at, ride_id,
  CASE WHEN NOT in_earlier THEN 'added' WHEN NOT in_later THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN in_earlier AND in_later THEN list_filter(columns, lambda x: x IS NOT NULL) END AS changed_columns
FROM rides WHERE later_rows IS DISTINCT FROM earlier_rows
