SELECT ride_date, CAST(count(*) AS BIGINT) AS rows, list_sort(list(DISTINCT source_file)) AS source_files,
  CAST(count(*) FILTER (WHERE ride_duration_sec IS NULL) AS BIGINT) AS null_durations
FROM ride_mart GROUP BY ride_date
