WITH routes AS (
    SELECT c.name AS origin_city, tm.name AS terminal, CAST(sum(passengers) AS BIGINT) AS total_passengers,
           CAST(sum(CASE WHEN (hour(arrived_at) BETWEEN 6 AND 9 OR hour(arrived_at) BETWEEN 16 AND 19) THEN passengers ELSE 0 END) AS BIGINT) AS peak_passengers,
           CAST(sum(CASE WHEN (hour(arrived_at) BETWEEN 6 AND 9 OR hour(arrived_at) BETWEEN 16 AND 19) THEN 0 ELSE passengers END) AS BIGINT) AS off_peak_passengers
    FROM (SELECT DISTINCT ON (trip_id) * FROM trips) t JOIN cities c ON t.origin_city_id = c.city_id JOIN terminals tm ON t.terminal_id = tm.terminal_id
    GROUP BY 1, 2),
ranked AS (SELECT *, rank() OVER (ORDER BY total_passengers DESC) AS route_rank FROM routes)
SELECT CAST(route_rank AS INTEGER) AS route_rank, origin_city, terminal, total_passengers, peak_passengers, off_peak_passengers,
       peak_passengers - off_peak_passengers AS peak_minus_off_peak
FROM ranked ORDER BY total_passengers DESC, origin_city, terminal LIMIT 100
