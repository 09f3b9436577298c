WITH r AS (SELECT * FROM panel_requests WHERE start_date <= end_date),
sel AS (
  SELECT r.request_id, m.* FROM r JOIN ride_mart m ON m.ride_date BETWEEN r.start_date AND r.end_date
  WHERE (CASE WHEN r.rider_types IS NULL THEN m.member_casual IS NOT NULL WHEN len(r.rider_types) = 0 THEN true
              ELSE coalesce(list_contains(r.rider_types, m.member_casual), false) END)
    AND (CASE WHEN r.bike_types IS NULL THEN m.rideable_type IS NOT NULL WHEN len(r.bike_types) = 0 THEN true
              ELSE coalesce(list_contains(r.bike_types, m.rideable_type), false) END)
),
by_bike AS (SELECT request_id, rideable_type, count(*) AS c FROM sel GROUP BY 1, 2),
top AS (SELECT request_id, rideable_type, c,
  row_number() OVER (PARTITION BY request_id ORDER BY c DESC, rideable_type ASC NULLS LAST) AS rn FROM by_bike),
agg AS (
  SELECT request_id, count(*) AS trips,
    CAST(sum(ride_duration_sec) AS DOUBLE) / NULLIF(count(ride_duration_sec), 0) AS avg_duration_sec,
    CAST(count(*) FILTER (WHERE member_casual = 'member') AS DOUBLE) / count(*) AS member_share,
    CAST(count(*) FILTER (WHERE lower(rideable_type) LIKE '%electric%') AS DOUBLE) / count(*) AS electric_share
  FROM sel GROUP BY 1
),
k AS (
  SELECT r.request_id, CAST(coalesce(agg.trips, 0) AS BIGINT) AS trips, agg.avg_duration_sec, agg.member_share,
    agg.electric_share, top.rideable_type AS top_bike_type, CAST(top.c AS BIGINT) AS top_bike_trips
  FROM r LEFT JOIN agg ON agg.request_id = r.request_id LEFT JOIN top ON top.request_id = r.request_id AND top.rn = 1
)
SELECT request_id, 'Total trips' AS label, format('{:,}', trips) AS value FROM k
UNION ALL SELECT request_id, 'Avg duration', printf('%.1f', avg_duration_sec / 60) || ' min' FROM k
UNION ALL SELECT request_id, 'Member share', printf('%.1f', member_share * 100) || '%' FROM k
UNION ALL SELECT request_id, 'Electric share', printf('%.1f', electric_share * 100) || '%' FROM k
UNION ALL SELECT request_id, 'Top bike type', CASE WHEN top_bike_trips IS NULL THEN 'N/A (0)'
  ELSE top_bike_type || ' (' || format('{:,}', top_bike_trips) || ')' END FROM k
