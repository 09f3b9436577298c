WITH e AS (
  SELECT start_station_id AS station_id, started_at AS m, 1 AS d, 0 AS a FROM ride_mart WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT end_station_id, ended_at, 0, 1 FROM ride_mart WHERE end_station_id IS NOT NULL AND ended_at IS NOT NULL
),
moments AS (SELECT station_id, CAST(m AS DATE) AS day, m, sum(d) AS d, sum(a) AS a FROM e GROUP BY ALL),
running AS (SELECT *, sum(d - a) OVER (PARTITION BY station_id, day ORDER BY m) AS missing FROM moments)
SELECT station_id, day, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
  CAST(greatest(max(missing), 0) AS BIGINT) AS bikes_needed, CAST(greatest(-min(missing), 0) AS BIGINT) AS docks_needed
FROM running GROUP BY 1, 2
