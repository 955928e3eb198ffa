SELECT tm.name AS terminal, CAST(arrived_at AS DATE) AS arrival_date, CAST(count(*) AS BIGINT) AS trips,
       CAST(sum(passengers) AS BIGINT) AS passengers, CAST(sum(CASE WHEN (hour(arrived_at) BETWEEN 6 AND 9 OR hour(arrived_at) BETWEEN 16 AND 19) THEN passengers ELSE 0 END) AS BIGINT) AS peak_passengers,
       CAST(sign(sum(date_diff('second', departed_at, arrived_at))) * ((abs(sum(date_diff('second', departed_at, arrived_at))) + 30 * count(*)) // (60 * count(*))) AS INTEGER) AS avg_minutes
FROM (SELECT DISTINCT ON (trip_id) * FROM trips) t JOIN terminals tm USING (terminal_id) GROUP BY 1, 2
