SELECT ride_id, ride_date, CAST(date_trunc('month', ride_date) AS DATE) AS month_start,
  CAST(dayofweek(ride_date) + 1 AS INTEGER) AS day_of_week,
  CASE WHEN isodow(ride_date) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
  CASE WHEN member_casual = 'member' THEN 1 ELSE 0 END AS is_member,
  CASE WHEN lower(rideable_type) LIKE '%electric%' THEN 1 ELSE 0 END AS is_electric,
  ride_duration_sec / 60.0 AS duration_min
FROM ride_mart
