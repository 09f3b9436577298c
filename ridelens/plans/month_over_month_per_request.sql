WITH r AS (SELECT * FROM panel_requests WHERE start_date <= end_date),
dated AS (SELECT r.request_id, m.* FROM r JOIN ride_mart m ON m.ride_date BETWEEN r.start_date AND r.end_date),
monthly AS (SELECT request_id, CAST(date_trunc('month', ride_date) AS DATE) AS month, count(*) AS trips FROM dated GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY month DESC) AS rn FROM monthly),
one AS (
  SELECT r.request_id,
    max(month) FILTER (WHERE rn = 1) AS curr_month, CAST(max(trips) FILTER (WHERE rn = 1) AS BIGINT) AS curr_trips,
    max(month) FILTER (WHERE rn = 2) AS prev_month, CAST(max(trips) FILTER (WHERE rn = 2) AS BIGINT) AS prev_trips
  FROM r LEFT JOIN ranked ON ranked.request_id = r.request_id GROUP BY r.request_id
)
SELECT *, curr_trips - prev_trips AS delta_trips, CAST(curr_trips - prev_trips AS DOUBLE) / NULLIF(prev_trips, 0) AS pct_change
FROM one
