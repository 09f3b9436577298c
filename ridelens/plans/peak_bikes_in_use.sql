WITH t AS (SELECT started_at AS s, ended_at AS e FROM ride_mart WHERE ended_at > started_at),
days AS (SELECT unnest(generate_series(min(s)::DATE, max(e)::DATE, INTERVAL 1 DAY)) AS m FROM t),
moments AS (SELECT m, sum(d) AS d FROM (SELECT s AS m, 1 AS d FROM t UNION ALL SELECT e, -1 FROM t UNION ALL SELECT m, 0 FROM days) GROUP BY 1),
levels AS (SELECT m, sum(d) OVER (ORDER BY m) AS n FROM moments),
ranked AS (SELECT CAST(m AS DATE) AS day, m, n, row_number() OVER (PARTITION BY CAST(m AS DATE) ORDER BY n DESC, m) AS place FROM levels)
SELECT day, CAST(n AS BIGINT) AS peak_trips, m AS peak_at FROM ranked WHERE place = 1 AND n > 0
