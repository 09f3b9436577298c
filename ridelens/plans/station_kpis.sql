SELECT start_station_name, CAST(count(*) AS BIGINT) AS trips,
  CAST(sum(ride_duration_sec) AS DOUBLE) / NULLIF(count(ride_duration_sec), 0) AS avg_duration_sec,
  CAST(count(*) FILTER (WHERE member_casual = 'member') AS DOUBLE) / count(*) AS member_share,
  CAST(count(*) FILTER (WHERE lower(rideable_type) LIKE '%electric%') AS DOUBLE) / count(*) AS electric_share
FROM ride_mart
WHERE ride_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND member_casual IS NOT NULL
  AND rideable_type IS NOT NULL AND start_station_name IS NOT NULL
GROUP BY start_station_name
