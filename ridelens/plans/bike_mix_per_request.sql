WITH r AS (SELECT * FROM panel_requests WHERE start_date <= end_date),
sel AS (
  SELECT r.request_id, m.* FROM r JOIN ride_mart m ON m.ride_date BETWEEN r.start_date AND r.end_date
  WHERE (CASE WHEN r.rider_types IS NULL THEN m.member_casual IS NOT NULL WHEN len(r.rider_types) = 0 THEN true
              ELSE coalesce(list_contains(r.rider_types, m.member_casual), false) END)
    AND (CASE WHEN r.bike_types IS NULL THEN m.rideable_type IS NOT NULL WHEN len(r.bike_types) = 0 THEN true
              ELSE coalesce(list_contains(r.bike_types, m.rideable_type), false) END)
)
SELECT request_id, CAST(date_trunc('month', ride_date) AS DATE) AS month, rideable_type, CAST(count(*) AS BIGINT) AS trip_count
FROM sel GROUP BY 1, 2, 3
