SELECT 'terminals' AS table_name, 'terminal_id' AS key_columns, coalesce(CAST(terminal_id AS VARCHAR), '') AS key_value, CAST(count(*) AS BIGINT) AS rows FROM terminals GROUP BY terminal_id HAVING count(*) > 1 UNION ALL SELECT 'companies' AS table_name, 'company_id' AS key_columns, coalesce(CAST(company_id AS VARCHAR), '') AS key_value, CAST(count(*) AS BIGINT) AS rows FROM companies GROUP BY company_id HAVING count(*) > 1 UNION ALL SELECT 'subregions' AS table_name, 'subregion_id' AS key_columns, coalesce(CAST(subregion_id AS VARCHAR), '') AS key_value, CAST(count(*) AS BIGINT) AS rows FROM subregions GROUP BY subregion_id HAVING count(*) > 1 UNION ALL SELECT 'cities' AS table_name, 'city_id' AS key_columns, coalesce(CAST(city_id AS VARCHAR), '') AS key_value, CAST(count(*) AS BIGINT) AS rows FROM cities GROUP BY city_id HAVING count(*) > 1 UNION ALL SELECT 'vehicle_classes' AS table_name, 'vehicle_class_id' AS key_columns, coalesce(CAST(vehicle_class_id AS VARCHAR), '') AS key_value, CAST(count(*) AS BIGINT) AS rows FROM vehicle_classes GROUP BY vehicle_class_id HAVING count(*) > 1 UNION ALL SELECT 'trips' AS table_name, 'trip_id' AS key_columns, coalesce(CAST(trip_id AS VARCHAR), '') AS key_value, CAST(count(*) AS BIGINT) AS rows FROM trips GROUP BY trip_id HAVING count(*) > 1 UNION ALL SELECT 'daily_stats' AS table_name, 'stat_id' AS key_columns, coalesce(CAST(stat_id AS VARCHAR), '') AS key_value, CAST(count(*) AS BIGINT) AS rows FROM daily_stats GROUP BY stat_id HAVING count(*) > 1 UNION ALL SELECT 'terminals' AS table_name, 'name' AS key_columns, coalesce(CAST(name AS VARCHAR), '') AS key_value, CAST(count(*) AS BIGINT) AS rows FROM terminals GROUP BY name HAVING count(*) > 1 UNION ALL SELECT 'companies' AS table_name, 'name' AS key_columns, coalesce(CAST(name AS VARCHAR), '') AS key_value, CAST(count(*) AS BIGINT) AS rows FROM companies GROUP BY name HAVING count(*) > 1 UNION ALL SELECT 'subregions' AS table_name, 'name' AS key_columns, coalesce(CAST(name AS VARCHAR), '') AS key_value, CAST(count(*) AS BIGINT) AS rows FROM subregions GROUP BY name HAVING count(*) > 1 UNION ALL SELECT 'cities' AS table_name, 'name,subregion_id' AS key_columns, coalesce(CAST(name AS VARCHAR), '') || '|' || coalesce(CAST(subregion_id AS VARCHAR), '') AS key_value, CAST(count(*) AS BIGINT) AS rows FROM cities GROUP BY name, subregion_id HAVING count(*) > 1 UNION ALL SELECT 'vehicle_classes' AS table_name, 'name' AS key_columns, coalesce(CAST(name AS VARCHAR), '') AS key_value, CAST(count(*) AS BIGINT) AS rows FROM vehicle_classes GROUP BY name HAVING count(*) > 1 UNION ALL SELECT 'daily_stats' AS table_name, 'arrival_date,terminal_id,company_id' AS key_columns, coalesce(CAST(arrival_date AS VARCHAR), '') || '|' || coalesce(CAST(terminal_id AS VARCHAR), '') || '|' || coalesce(CAST(company_id AS VARCHAR), '') AS key_value, CAST(count(*) AS BIGINT) AS rows FROM daily_stats GROUP BY arrival_date, terminal_id, company_id HAVING count(*) > 1
