WITH c AS (SELECT month, member_casual, count(*) AS n FROM (SELECT *, CAST(date_trunc('month', ride_date) AS DATE) AS month FROM ride_mart WHERE member_casual IS NOT NULL AND rideable_type IS NOT NULL) GROUP BY 1, 2)
SELECT month, member_casual, CAST(n AS BIGINT) AS trip_count, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY month) AS share
FROM c
