SELECT source_file, file_modified_at, CAST(count(*) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM ride_landing d WHERE d.source_file = l.source_file AND d.file_modified_at = l.file_modified_at)) AS BIGINT) AS distinct_rows,
  CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(started_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(trim(started_at) AS TIMESTAMP) END) IS NULL) AS BIGINT) AS bad_starts,
  CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(ended_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(trim(ended_at) AS TIMESTAMP) END) IS NULL) AS BIGINT) AS bad_ends,
  min(CASE WHEN regexp_full_match(trim(started_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(trim(started_at) AS TIMESTAMP) END) AS min_start, max(CASE WHEN regexp_full_match(trim(started_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(trim(started_at) AS TIMESTAMP) END) AS max_start
FROM ride_landing l GROUP BY source_file, file_modified_at
