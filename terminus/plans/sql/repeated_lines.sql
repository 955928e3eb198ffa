SELECT file_name, received_at, CAST(count(*) AS BIGINT) AS copies, min(line_no) AS first_line_no, terminal, company, origin_city, subregion, vehicle_class, departed_at, arrived_at, passengers
FROM arrival_lines GROUP BY file_name, received_at, terminal, company, origin_city, subregion, vehicle_class, departed_at, arrived_at, passengers HAVING count(*) > 1
