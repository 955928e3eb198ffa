SELECT 'cities' AS child_table, 'subregion_id' AS child_column, CAST(subregion_id AS INTEGER) AS missing_id, CAST(count(*) AS BIGINT) AS rows FROM cities WHERE subregion_id IS NOT NULL AND subregion_id NOT IN (SELECT subregion_id FROM subregions) GROUP BY subregion_id UNION ALL SELECT 'trips' AS child_table, 'terminal_id' AS child_column, CAST(terminal_id AS INTEGER) AS missing_id, CAST(count(*) AS BIGINT) AS rows FROM trips WHERE terminal_id IS NOT NULL AND terminal_id NOT IN (SELECT terminal_id FROM terminals) GROUP BY terminal_id UNION ALL SELECT 'trips' AS child_table, 'company_id' AS child_column, CAST(company_id AS INTEGER) AS missing_id, CAST(count(*) AS BIGINT) AS rows FROM trips WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM companies) GROUP BY company_id UNION ALL SELECT 'trips' AS child_table, 'origin_city_id' AS child_column, CAST(origin_city_id AS INTEGER) AS missing_id, CAST(count(*) AS BIGINT) AS rows FROM trips WHERE origin_city_id IS NOT NULL AND origin_city_id NOT IN (SELECT city_id FROM cities) GROUP BY origin_city_id UNION ALL SELECT 'trips' AS child_table, 'vehicle_class_id' AS child_column, CAST(vehicle_class_id AS INTEGER) AS missing_id, CAST(count(*) AS BIGINT) AS rows FROM trips WHERE vehicle_class_id IS NOT NULL AND vehicle_class_id NOT IN (SELECT vehicle_class_id FROM vehicle_classes) GROUP BY vehicle_class_id UNION ALL SELECT 'daily_stats' AS child_table, 'terminal_id' AS child_column, CAST(terminal_id AS INTEGER) AS missing_id, CAST(count(*) AS BIGINT) AS rows FROM daily_stats WHERE terminal_id IS NOT NULL AND terminal_id NOT IN (SELECT terminal_id FROM terminals) GROUP BY terminal_id UNION ALL SELECT 'daily_stats' AS child_table, 'company_id' AS child_column, CAST(company_id AS INTEGER) AS missing_id, CAST(count(*) AS BIGINT) AS rows FROM daily_stats WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM companies) GROUP BY company_id
