SELECT tm.name AS terminal, v.name AS vehicle_class, CAST(count(*) AS BIGINT) AS trips, CAST(sum(passengers) AS BIGINT) AS passengers,
       CAST(sum(passengers) AS DOUBLE) / count(*) AS avg_passengers
FROM (SELECT DISTINCT ON (trip_id) * FROM trips) t JOIN terminals tm USING (terminal_id) JOIN vehicle_classes v USING (vehicle_class_id) GROUP BY 1, 2
