SELECT tm.name AS terminal, c.name AS company, CAST(count(*) AS BIGINT) AS total_trips, CAST(sum(t.passengers) AS BIGINT) AS total_passengers
FROM (SELECT DISTINCT ON (trip_id) * FROM trips) t JOIN terminals tm USING (terminal_id) JOIN companies c USING (company_id)
GROUP BY tm.name, c.name
