SELECT start_station_name, end_station_name,
       CAST(count(*) AS BIGINT) AS trip_count,
       CAST(sum(CASE WHEN member_casual = 'member' THEN 1 ELSE 0 END) AS BIGINT) AS member_trips,
       avg(ride_duration_sec) AS avg_duration_sec
FROM ride_mart
WHERE ride_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND member_casual IS NOT NULL AND rideable_type IS NOT NULL
  AND start_station_name IS NOT NULL AND end_station_name IS NOT NULL
GROUP BY 1, 2
ORDER BY trip_count DESC, start_station_name, end_station_name
