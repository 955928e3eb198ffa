SELECT trip_id, terminal_id, company_id, departed_at, arrived_at, CAST(date_diff('second', departed_at, arrived_at) / 60 AS BIGINT) AS duration_minutes
FROM (SELECT DISTINCT ON (trip_id) * FROM trips) WHERE arrived_at < departed_at
