SELECT trip_id, terminal_id, company_id, origin_city_id, vehicle_class_id, departed_at, arrived_at, passengers, arrival_date FROM (SELECT DISTINCT ON (trip_id) * FROM trips)
WHERE arrived_at >= TIMESTAMP '2024-11-25 00:00:00' AND arrived_at < TIMESTAMP '2024-11-26 00:00:00'
