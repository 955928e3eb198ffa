SELECT file_name, line_no, received_at, 'terminal' AS field, CAST(length(terminal) AS INTEGER) AS length, terminal AS value FROM arrival_lines WHERE (NOT (terminal IS NULL OR terminal IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND length(terminal) > 100) UNION ALL SELECT file_name, line_no, received_at, 'company' AS field, CAST(length(company) AS INTEGER) AS length, company AS value FROM arrival_lines WHERE (NOT (company IS NULL OR company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND length(company) > 255) UNION ALL SELECT file_name, line_no, received_at, 'origin_city' AS field, CAST(length(origin_city) AS INTEGER) AS length, origin_city AS value FROM arrival_lines WHERE (NOT (origin_city IS NULL OR origin_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND length(origin_city) > 100) UNION ALL SELECT file_name, line_no, received_at, 'subregion' AS field, CAST(length(subregion) AS INTEGER) AS length, subregion AS value FROM arrival_lines WHERE (NOT (subregion IS NULL OR subregion IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND length(subregion) > 100) UNION ALL SELECT file_name, line_no, received_at, 'vehicle_class' AS field, CAST(length(vehicle_class) AS INTEGER) AS length, vehicle_class AS value FROM arrival_lines WHERE (NOT (vehicle_class IS NULL OR vehicle_class IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND length(vehicle_class) > 100) UNION ALL SELECT file_name, line_no, received_at, 'passengers' AS field, CAST(length(passengers) AS INTEGER) AS length, passengers AS value FROM arrival_lines WHERE NOT (passengers IS NULL OR passengers IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(trim(passengers, ' '), '-?[0-9]+') AND try_cast(trim(passengers, ' ') AS INTEGER) IS NULL
