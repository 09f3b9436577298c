SELECT ride_date, member_casual, rideable_type, CAST(count(*) AS BIGINT) AS trips,
  CAST(sum(ride_duration_sec) AS BIGINT) AS duration_sum, CAST(count(ride_duration_sec) AS BIGINT) AS duration_count
FROM ride_mart GROUP BY ALL
