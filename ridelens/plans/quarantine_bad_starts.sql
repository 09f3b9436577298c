SELECT * FROM ride_landing WHERE (CASE WHEN regexp_full_match(trim(started_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(trim(started_at) AS TIMESTAMP) END) IS NULL
