SELECT c.name AS origin_city, tm.name AS terminal, CASE WHEN (hour(arrived_at) BETWEEN 6 AND 9 OR hour(arrived_at) BETWEEN 16 AND 19) THEN 'peak' ELSE 'off_peak' END AS band,
       CAST(sum(passengers) AS BIGINT) AS passengers, CAST(count(*) AS BIGINT) AS trips
FROM (SELECT DISTINCT ON (trip_id) * FROM trips) t JOIN cities c ON t.origin_city_id = c.city_id JOIN terminals tm ON t.terminal_id = tm.terminal_id
GROUP BY 1, 2, 3
