WITH h AS (
    SELECT tm.name AS terminal, CAST(hour(arrived_at) AS INTEGER) AS arrival_hour, CAST(count(*) AS BIGINT) AS trips,
           CAST(sum(passengers) AS BIGINT) AS passengers
    FROM (SELECT DISTINCT ON (trip_id) * FROM trips) t JOIN terminals tm USING (terminal_id) GROUP BY 1, 2)
SELECT terminal, arrival_hour, trips, passengers, CAST(rank() OVER (PARTITION BY terminal ORDER BY passengers DESC) AS INTEGER) AS hour_rank FROM h
