SELECT 'arrival_lines' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT file_name) AS BIGINT) AS distinct_first FROM arrival_lines UNION ALL SELECT 'trips' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT trip_id) AS BIGINT) AS distinct_first FROM trips UNION ALL SELECT 'daily_stats' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT stat_id) AS BIGINT) AS distinct_first FROM daily_stats UNION ALL SELECT 'terminals' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT terminal_id) AS BIGINT) AS distinct_first FROM terminals UNION ALL SELECT 'companies' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT company_id) AS BIGINT) AS distinct_first FROM companies UNION ALL SELECT 'subregions' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT subregion_id) AS BIGINT) AS distinct_first FROM subregions UNION ALL SELECT 'cities' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT city_id) AS BIGINT) AS distinct_first FROM cities UNION ALL SELECT 'vehicle_classes' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT vehicle_class_id) AS BIGINT) AS distinct_first FROM vehicle_classes
