WITH cur AS (SELECT l.* FROM ride_landing l JOIN (SELECT source_file, max(file_modified_at) AS m FROM ride_landing GROUP BY 1) c ON l.source_file = c.source_file AND l.file_modified_at = c.m),
c AS (
  SELECT source_file, count(*) AS raw_rows, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(started_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(trim(started_at) AS TIMESTAMP) END) IS NOT NULL) AS staged_rows
  FROM cur GROUP BY 1
),
old AS (SELECT source_file, count(*) AS n FROM ride_mart GROUP BY 1)
SELECT c.source_file, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(staged_rows AS BIGINT) AS staged_rows,
  CAST(raw_rows - staged_rows AS BIGINT) AS quarantined_rows, CAST(coalesce(old.n, 0) AS BIGINT) AS old_mart_rows,
  CAST(staged_rows AS BIGINT) AS new_mart_rows
FROM c LEFT JOIN old ON old.source_file = c.source_file
