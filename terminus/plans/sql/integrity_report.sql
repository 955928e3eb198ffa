SELECT 'primary_key' AS kind, 'terminals' AS table_name, 'terminal_id' AS columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT terminal_id FROM terminals)) AS BIGINT) AS violations FROM terminals UNION ALL SELECT 'primary_key' AS kind, 'companies' AS table_name, 'company_id' AS columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT company_id FROM companies)) AS BIGINT) AS violations FROM companies UNION ALL SELECT 'primary_key' AS kind, 'subregions' AS table_name, 'subregion_id' AS columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT subregion_id FROM subregions)) AS BIGINT) AS violations FROM subregions UNION ALL SELECT 'primary_key' AS kind, 'cities' AS table_name, 'city_id' AS columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT city_id FROM cities)) AS BIGINT) AS violations FROM cities UNION ALL SELECT 'primary_key' AS kind, 'vehicle_classes' AS table_name, 'vehicle_class_id' AS columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT vehicle_class_id FROM vehicle_classes)) AS BIGINT) AS violations FROM vehicle_classes UNION ALL SELECT 'primary_key' AS kind, 'trips' AS table_name, 'trip_id' AS columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT trip_id FROM trips)) AS BIGINT) AS violations FROM trips UNION ALL SELECT 'primary_key' AS kind, 'daily_stats' AS table_name, 'stat_id' AS columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT stat_id FROM daily_stats)) AS BIGINT) AS violations FROM daily_stats UNION ALL SELECT 'unique' AS kind, 'terminals' AS table_name, 'name' AS columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT name FROM terminals)) AS BIGINT) AS violations FROM terminals UNION ALL SELECT 'unique' AS kind, 'companies' AS table_name, 'name' AS columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT name FROM companies)) AS BIGINT) AS violations FROM companies UNION ALL SELECT 'unique' AS kind, 'subregions' AS table_name, 'name' AS columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT name FROM subregions)) AS BIGINT) AS violations FROM subregions UNION ALL SELECT 'unique' AS kind, 'cities' AS table_name, 'name,subregion_id' AS columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT name, subregion_id FROM cities)) AS BIGINT) AS violations FROM cities UNION ALL SELECT 'unique' AS kind, 'vehicle_classes' AS table_name, 'name' AS columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT name FROM vehicle_classes)) AS BIGINT) AS violations FROM vehicle_classes UNION ALL SELECT 'unique' AS kind, 'daily_stats' AS table_name, 'arrival_date,terminal_id,company_id' AS columns, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT arrival_date, terminal_id, company_id FROM daily_stats)) AS BIGINT) AS violations FROM daily_stats UNION ALL SELECT 'foreign_key' AS kind, 'cities' AS table_name, 'subregion_id' AS columns, CAST(count(*) AS BIGINT) AS violations FROM cities WHERE subregion_id IS NOT NULL AND subregion_id NOT IN (SELECT subregion_id FROM subregions) UNION ALL SELECT 'foreign_key' AS kind, 'trips' AS table_name, 'terminal_id' AS columns, CAST(count(*) AS BIGINT) AS violations FROM trips WHERE terminal_id IS NOT NULL AND terminal_id NOT IN (SELECT terminal_id FROM terminals) UNION ALL SELECT 'foreign_key' AS kind, 'trips' AS table_name, 'company_id' AS columns, CAST(count(*) AS BIGINT) AS violations FROM trips WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM companies) UNION ALL SELECT 'foreign_key' AS kind, 'trips' AS table_name, 'origin_city_id' AS columns, CAST(count(*) AS BIGINT) AS violations FROM trips WHERE origin_city_id IS NOT NULL AND origin_city_id NOT IN (SELECT city_id FROM cities) UNION ALL SELECT 'foreign_key' AS kind, 'trips' AS table_name, 'vehicle_class_id' AS columns, CAST(count(*) AS BIGINT) AS violations FROM trips WHERE vehicle_class_id IS NOT NULL AND vehicle_class_id NOT IN (SELECT vehicle_class_id FROM vehicle_classes) UNION ALL SELECT 'foreign_key' AS kind, 'daily_stats' AS table_name, 'terminal_id' AS columns, CAST(count(*) AS BIGINT) AS violations FROM daily_stats WHERE terminal_id IS NOT NULL AND terminal_id NOT IN (SELECT terminal_id FROM terminals) UNION ALL SELECT 'foreign_key' AS kind, 'daily_stats' AS table_name, 'company_id' AS columns, CAST(count(*) AS BIGINT) AS violations FROM daily_stats WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM companies) UNION ALL SELECT 'not_null' AS kind, table_name, column_name AS columns, null_rows AS violations FROM (SELECT 'terminals' AS table_name, 'terminal_id' AS column_name, CAST(count(*) FILTER (WHERE terminal_id IS NULL) AS BIGINT) AS null_rows FROM terminals UNION ALL SELECT 'terminals' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_rows FROM terminals UNION ALL SELECT 'companies' AS table_name, 'company_id' AS column_name, CAST(count(*) FILTER (WHERE company_id IS NULL) AS BIGINT) AS null_rows FROM companies UNION ALL SELECT 'companies' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_rows FROM companies UNION ALL SELECT 'subregions' AS table_name, 'subregion_id' AS column_name, CAST(count(*) FILTER (WHERE subregion_id IS NULL) AS BIGINT) AS null_rows FROM subregions UNION ALL SELECT 'subregions' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_rows FROM subregions UNION ALL SELECT 'cities' AS table_name, 'city_id' AS column_name, CAST(count(*) FILTER (WHERE city_id IS NULL) AS BIGINT) AS null_rows FROM cities UNION ALL SELECT 'cities' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_rows FROM cities UNION ALL SELECT 'cities' AS table_name, 'subregion_id' AS column_name, CAST(count(*) FILTER (WHERE subregion_id IS NULL) AS BIGINT) AS null_rows FROM cities UNION ALL SELECT 'vehicle_classes' AS table_name, 'vehicle_class_id' AS column_name, CAST(count(*) FILTER (WHERE vehicle_class_id IS NULL) AS BIGINT) AS null_rows FROM vehicle_classes UNION ALL SELECT 'vehicle_classes' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_rows FROM vehicle_classes UNION ALL SELECT 'trips' AS table_name, 'trip_id' AS column_name, CAST(count(*) FILTER (WHERE trip_id IS NULL) AS BIGINT) AS null_rows FROM trips UNION ALL SELECT 'trips' AS table_name, 'terminal_id' AS column_name, CAST(count(*) FILTER (WHERE terminal_id IS NULL) AS BIGINT) AS null_rows FROM trips UNION ALL SELECT 'trips' AS table_name, 'company_id' AS column_name, CAST(count(*) FILTER (WHERE company_id IS NULL) AS BIGINT) AS null_rows FROM trips UNION ALL SELECT 'trips' AS table_name, 'origin_city_id' AS column_name, CAST(count(*) FILTER (WHERE origin_city_id IS NULL) AS BIGINT) AS null_rows FROM trips UNION ALL SELECT 'trips' AS table_name, 'vehicle_class_id' AS column_name, CAST(count(*) FILTER (WHERE vehicle_class_id IS NULL) AS BIGINT) AS null_rows FROM trips UNION ALL SELECT 'trips' AS table_name, 'departed_at' AS column_name, CAST(count(*) FILTER (WHERE departed_at IS NULL) AS BIGINT) AS null_rows FROM trips UNION ALL SELECT 'trips' AS table_name, 'arrived_at' AS column_name, CAST(count(*) FILTER (WHERE arrived_at IS NULL) AS BIGINT) AS null_rows FROM trips UNION ALL SELECT 'trips' AS table_name, 'passengers' AS column_name, CAST(count(*) FILTER (WHERE passengers IS NULL) AS BIGINT) AS null_rows FROM trips UNION ALL SELECT 'trips' AS table_name, 'arrival_date' AS column_name, CAST(count(*) FILTER (WHERE arrival_date IS NULL) AS BIGINT) AS null_rows FROM trips UNION ALL SELECT 'daily_stats' AS table_name, 'stat_id' AS column_name, CAST(count(*) FILTER (WHERE stat_id IS NULL) AS BIGINT) AS null_rows FROM daily_stats UNION ALL SELECT 'daily_stats' AS table_name, 'arrival_date' AS column_name, CAST(count(*) FILTER (WHERE arrival_date IS NULL) AS BIGINT) AS null_rows FROM daily_stats UNION ALL SELECT 'daily_stats' AS table_name, 'terminal_id' AS column_name, CAST(count(*) FILTER (WHERE terminal_id IS NULL) AS BIGINT) AS null_rows FROM daily_stats UNION ALL SELECT 'daily_stats' AS table_name, 'company_id' AS column_name, CAST(count(*) FILTER (WHERE company_id IS NULL) AS BIGINT) AS null_rows FROM daily_stats UNION ALL SELECT 'daily_stats' AS table_name, 'total_trips' AS column_name, CAST(count(*) FILTER (WHERE total_trips IS NULL) AS BIGINT) AS null_rows FROM daily_stats UNION ALL SELECT 'daily_stats' AS table_name, 'total_passengers' AS column_name, CAST(count(*) FILTER (WHERE total_passengers IS NULL) AS BIGINT) AS null_rows FROM daily_stats UNION ALL SELECT 'daily_stats' AS table_name, 'updated_at' AS column_name, CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS null_rows FROM daily_stats)
