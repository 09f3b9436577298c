SELECT CAST(date_trunc('month', ride_date) AS DATE) AS month, rideable_type, CAST(count(*) AS BIGINT) AS trip_count
FROM (SELECT * FROM ride_mart WHERE ride_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND member_casual IS NOT NULL AND rideable_type IS NOT NULL) GROUP BY 1, 2
