WITH cur AS (SELECT file_name, max(file_modified_at) AS file_modified_at FROM landing_files GROUP BY 1),
pending AS (
  SELECT * FROM cur WHERE NOT EXISTS (
    SELECT 1 FROM load_journal j WHERE j.status = 'committed' AND j.file_name = cur.file_name
      AND j.file_modified_at = cur.file_modified_at)
),
c AS (
  SELECT source_file, file_modified_at, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(started_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(trim(started_at) AS TIMESTAMP) END) IS NOT NULL) AS staged,
    count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(started_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(trim(started_at) AS TIMESTAMP) END) IS NULL) AS quarantined
  FROM ride_landing GROUP BY 1, 2
)
SELECT p.file_name, p.file_modified_at, CAST(coalesce(c.staged, 0) AS BIGINT) AS staged_rows,
  CAST(coalesce(c.quarantined, 0) AS BIGINT) AS quarantined_rows
FROM pending p LEFT JOIN c ON c.source_file = p.file_name AND c.file_modified_at = p.file_modified_at
