WITH sel AS (SELECT *, CAST(date_trunc('month', ride_date) AS DATE) AS month FROM ride_mart WHERE member_casual IS NOT NULL AND rideable_type IS NOT NULL),
by_bike AS (SELECT month, rideable_type, count(*) AS c FROM sel GROUP BY 1, 2),
top AS (SELECT month, rideable_type, c,
  row_number() OVER (PARTITION BY month ORDER BY c DESC, rideable_type ASC NULLS LAST) AS rn FROM by_bike),
agg AS (
  SELECT month, CAST(count(*) AS BIGINT) AS trips,
    CAST(sum(ride_duration_sec) AS DOUBLE) / NULLIF(count(ride_duration_sec), 0) AS avg_duration_sec,
    CAST(count(*) FILTER (WHERE member_casual = 'member') AS DOUBLE) / count(*) AS member_share,
    CAST(count(*) FILTER (WHERE lower(rideable_type) LIKE '%electric%') AS DOUBLE) / count(*) AS electric_share
  FROM sel GROUP BY month
)
SELECT agg.*, top.rideable_type AS top_bike_type, CAST(top.c AS BIGINT) AS top_bike_trips
FROM agg LEFT JOIN top ON agg.month = top.month AND top.rn = 1
