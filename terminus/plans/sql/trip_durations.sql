SELECT trip_id, CAST(date_diff('second', departed_at, arrived_at) AS BIGINT) AS duration_seconds, CAST(date_diff('second', departed_at, arrived_at) AS DOUBLE) / 60 AS duration_minutes FROM (SELECT DISTINCT ON (trip_id) * FROM trips)
