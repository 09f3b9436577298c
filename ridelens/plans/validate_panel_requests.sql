SELECT request_id, start_date <= end_date AS valid,
  CASE WHEN start_date > end_date THEN 'start after end' END AS reason,
  CAST(end_date - start_date AS INTEGER) AS span_days,
  CASE WHEN start_date <= end_date THEN
    CASE WHEN grain IN ('Daily', 'Monthly') THEN grain WHEN end_date - start_date > 45 THEN 'Monthly' ELSE 'Daily' END
  END AS grain,
  start_date <= end_date AND end_date - start_date >= 60 AS trend
FROM panel_requests
