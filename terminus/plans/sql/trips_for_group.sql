SELECT trip_id, terminal_id, company_id, origin_city_id, vehicle_class_id, departed_at, arrived_at, passengers, arrival_date FROM (SELECT DISTINCT ON (trip_id) * FROM trips)
WHERE CAST(arrived_at AS DATE) = DATE '2024-11-25' AND terminal_id = 1 AND company_id = 17
