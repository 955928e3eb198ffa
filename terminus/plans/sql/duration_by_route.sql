WITH d AS (SELECT c.name AS origin_city, tm.name AS terminal, date_diff('second', departed_at, arrived_at) AS sec
           FROM (SELECT DISTINCT ON (trip_id) * FROM trips) t JOIN cities c ON t.origin_city_id = c.city_id JOIN terminals tm ON t.terminal_id = tm.terminal_id)
SELECT origin_city, terminal, CAST(count(*) AS BIGINT) AS trips, CAST(sign(sum(sec)) * ((abs(sum(sec)) + 30 * count(*)) // (60 * count(*))) AS INTEGER) AS avg_minutes,
       CAST(min(sec) / 60 AS BIGINT) AS min_minutes, CAST(max(sec) / 60 AS BIGINT) AS max_minutes
FROM d GROUP BY 1, 2
