WITH cur AS (SELECT l.* FROM ride_landing l JOIN (SELECT source_file, max(file_modified_at) AS m FROM ride_landing GROUP BY 1) c ON l.source_file = c.source_file AND l.file_modified_at = c.m),
s AS (SELECT source_file, CAST(date_trunc('month', CASE WHEN regexp_full_match(trim(started_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(trim(started_at) AS TIMESTAMP) END) AS DATE) AS start_month FROM cur),
fm AS (SELECT file_name, arg_max(data_month, file_modified_at) AS data_month FROM landing_files GROUP BY 1)
SELECT s.source_file, s.start_month, CAST(count(*) AS BIGINT) AS rows
FROM s JOIN fm ON fm.file_name = s.source_file
WHERE s.start_month IS NOT NULL AND s.start_month <> CAST(fm.data_month || '-01' AS DATE)
GROUP BY 1, 2
