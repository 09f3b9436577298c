WITH c AS (
  SELECT month, start_station_name, count(*) AS n FROM (SELECT *, CAST(date_trunc('month', ride_date) AS DATE) AS month FROM ride_mart WHERE member_casual IS NOT NULL AND rideable_type IS NOT NULL)
  WHERE start_station_name IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY n DESC, start_station_name ASC) AS INTEGER) AS rank,
    start_station_name, CAST(n AS BIGINT) AS trip_count FROM c
)
SELECT * FROM r WHERE rank <= 10
