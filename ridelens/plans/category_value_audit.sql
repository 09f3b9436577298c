WITH p AS (
  SELECT 'member_casual' AS column_name, member_casual AS raw_value FROM ride_landing
  UNION ALL SELECT 'rideable_type', rideable_type FROM ride_landing
)
SELECT column_name, raw_value, CAST(count(*) AS BIGINT) AS rows, NULLIF(trim(raw_value), '') AS cleaned_value
FROM p GROUP BY column_name, raw_value
