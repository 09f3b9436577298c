
SELECT ride_id, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS distinct_versions
FROM (SELECT *, count(*) AS n FROM ride_mart GROUP BY ALL) GROUP BY ride_id HAVING sum(n) > 1
