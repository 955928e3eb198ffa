SELECT * FROM (SELECT 'terminals' AS table_name, 'terminal_id' AS column_name, CAST(count(*) FILTER (WHERE terminal_id IS NULL) AS BIGINT) AS null_rows FROM terminals UNION ALL SELECT 'terminals' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_rows FROM terminals UNION ALL SELECT 'companies' AS table_name, 'company_id' AS column_name, CAST(count(*) FILTER (WHERE company_id IS NULL) AS BIGINT) AS null_rows FROM companies UNION ALL SELECT 'companies' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_rows FROM companies UNION ALL SELECT 'subregions' AS table_name, 'subregion_id' AS column_name, CAST(count(*) FILTER (WHERE subregion_id IS NULL) AS BIGINT) AS null_rows FROM subregions UNION ALL SELECT 'subregions' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_rows FROM subregions UNION ALL SELECT 'cities' AS table_name, 'city_id' AS column_name, CAST(count(*) FILTER (WHERE city_id IS NULL) AS BIGINT) AS null_rows FROM cities UNION ALL SELECT 'cities' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_rows FROM cities UNION ALL SELECT 'cities' AS table_name, 'subregion_id' AS column_name, CAST(count(*) FILTER (WHERE subregion_id IS NULL) AS BIGINT) AS null_rows FROM cities UNION ALL SELECT 'vehicle_classes' AS table_name, 'vehicle_class_id' AS column_name, CAST(count(*) FILTER (WHERE vehicle_class_id IS NULL) AS BIGINT) AS null_rows FROM vehicle_classes UNION ALL SELECT 'vehicle_classes' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_rows FROM vehicle_classes UNION ALL SELECT 'trips' AS table_name, 'trip_id' AS column_name, CAST(count(*) FILTER (WHERE trip_id IS NULL) AS BIGINT) AS null_rows FROM trips UNION ALL SELECT 'trips' AS table_name, 'terminal_id' AS column_name, CAST(count(*) FILTER (WHERE terminal_id IS NULL) AS BIGINT) AS null_rows FROM trips UNION ALL SELECT 'trips' AS table_name, 'company_id' AS column_name, CAST(count(*) FILTER (WHERE company_id IS NULL) AS BIGINT) AS null_rows FROM trips UNION ALL SELECT 'trips' AS table_name, 'origin_city_id' AS column_name, CAST(count(*) FILTER (WHERE origin_city_id IS NULL) AS BIGINT) AS null_rows FROM trips UNION ALL SELECT 'trips' AS table_name, 'vehicle_class_id' AS column_name, CAST(count(*) FILTER (WHERE vehicle_class_id IS NULL) AS BIGINT) AS null_rows FROM trips UNION ALL SELECT 'trips' AS table_name, 'departed_at' AS column_name, CAST(count(*) FILTER (WHERE departed_at IS NULL) AS BIGINT) AS null_rows FROM trips UNION ALL SELECT 'trips' AS table_name, 'arrived_at' AS column_name, CAST(count(*) FILTER (WHERE arrived_at IS NULL) AS BIGINT) AS null_rows FROM trips UNION ALL SELECT 'trips' AS table_name, 'passengers' AS column_name, CAST(count(*) FILTER (WHERE passengers IS NULL) AS BIGINT) AS null_rows FROM trips UNION ALL SELECT 'trips' AS table_name, 'arrival_date' AS column_name, CAST(count(*) FILTER (WHERE arrival_date IS NULL) AS BIGINT) AS null_rows FROM trips UNION ALL SELECT 'daily_stats' AS table_name, 'stat_id' AS column_name, CAST(count(*) FILTER (WHERE stat_id IS NULL) AS BIGINT) AS null_rows FROM daily_stats UNION ALL SELECT 'daily_stats' AS table_name, 'arrival_date' AS column_name, CAST(count(*) FILTER (WHERE arrival_date IS NULL) AS BIGINT) AS null_rows FROM daily_stats UNION ALL SELECT 'daily_stats' AS table_name, 'terminal_id' AS column_name, CAST(count(*) FILTER (WHERE terminal_id IS NULL) AS BIGINT) AS null_rows FROM daily_stats UNION ALL SELECT 'daily_stats' AS table_name, 'company_id' AS column_name, CAST(count(*) FILTER (WHERE company_id IS NULL) AS BIGINT) AS null_rows FROM daily_stats UNION ALL SELECT 'daily_stats' AS table_name, 'total_trips' AS column_name, CAST(count(*) FILTER (WHERE total_trips IS NULL) AS BIGINT) AS null_rows FROM daily_stats UNION ALL SELECT 'daily_stats' AS table_name, 'total_passengers' AS column_name, CAST(count(*) FILTER (WHERE total_passengers IS NULL) AS BIGINT) AS null_rows FROM daily_stats UNION ALL SELECT 'daily_stats' AS table_name, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS null_rows FROM daily_stats) WHERE null_rows > 0
