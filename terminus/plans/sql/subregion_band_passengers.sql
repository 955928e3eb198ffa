SELECT s.name AS subregion, tm.name AS terminal, CAST(count(*) AS BIGINT) AS trips, CAST(sum(passengers) AS BIGINT) AS passengers,
       CAST(sum(CASE WHEN (hour(arrived_at) BETWEEN 6 AND 9 OR hour(arrived_at) BETWEEN 16 AND 19) THEN passengers ELSE 0 END) AS BIGINT) AS peak_passengers,
       CAST(sum(CASE WHEN (hour(arrived_at) BETWEEN 6 AND 9 OR hour(arrived_at) BETWEEN 16 AND 19) THEN 0 ELSE passengers END) AS BIGINT) AS off_peak_passengers
FROM (SELECT DISTINCT ON (trip_id) * FROM trips) t JOIN cities c ON t.origin_city_id = c.city_id JOIN subregions s ON c.subregion_id = s.subregion_id
     JOIN terminals tm ON t.terminal_id = tm.terminal_id
GROUP BY 1, 2
