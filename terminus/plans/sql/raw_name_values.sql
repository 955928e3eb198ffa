SELECT 'terminal' AS column_name, terminal AS value, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT file_name) AS BIGINT) AS files FROM arrival_lines WHERE NOT (terminal IS NULL OR terminal IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) GROUP BY terminal UNION ALL SELECT 'company' AS column_name, company AS value, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT file_name) AS BIGINT) AS files FROM arrival_lines WHERE NOT (company IS NULL OR company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) GROUP BY company UNION ALL SELECT 'origin_city' AS column_name, origin_city AS value, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT file_name) AS BIGINT) AS files FROM arrival_lines WHERE NOT (origin_city IS NULL OR origin_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) GROUP BY origin_city UNION ALL SELECT 'subregion' AS column_name, subregion AS value, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT file_name) AS BIGINT) AS files FROM arrival_lines WHERE NOT (subregion IS NULL OR subregion IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) GROUP BY subregion UNION ALL SELECT 'vehicle_class' AS column_name, vehicle_class AS value, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT file_name) AS BIGINT) AS files FROM arrival_lines WHERE NOT (vehicle_class IS NULL OR vehicle_class IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) GROUP BY vehicle_class
