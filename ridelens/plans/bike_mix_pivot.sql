SELECT CAST(date_trunc('month', ride_date) AS DATE) AS month,
  CAST(count(*) FILTER (WHERE rideable_type = 'Electric_Scooter') AS BIGINT) AS Electric_Scooter,
  CAST(count(*) FILTER (WHERE rideable_type = 'classic_bike') AS BIGINT) AS classic_bike,
  CAST(count(*) FILTER (WHERE rideable_type = 'docked_bike') AS BIGINT) AS docked_bike,
  CAST(count(*) FILTER (WHERE rideable_type = 'electric_bike') AS BIGINT) AS electric_bike
FROM (SELECT * FROM ride_mart WHERE ride_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND member_casual IS NOT NULL AND rideable_type IS NOT NULL) GROUP BY 1
