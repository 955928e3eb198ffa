SELECT * FROM (SELECT file_name, line_no, received_at, 'terminal' AS field, CASE WHEN (terminal IS NULL OR terminal IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN length(terminal) > 100 THEN 'too_long' END AS reason, terminal AS value FROM arrival_lines UNION ALL SELECT file_name, line_no, received_at, 'company' AS field, CASE WHEN (company IS NULL OR company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN length(company) > 255 THEN 'too_long' END AS reason, company AS value FROM arrival_lines UNION ALL SELECT file_name, line_no, received_at, 'origin_city' AS field, CASE WHEN (origin_city IS NULL OR origin_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN length(origin_city) > 100 THEN 'too_long' END AS reason, origin_city AS value FROM arrival_lines UNION ALL SELECT file_name, line_no, received_at, 'subregion' AS field, CASE WHEN (subregion IS NULL OR subregion IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN length(subregion) > 100 THEN 'too_long' END AS reason, subregion AS value FROM arrival_lines UNION ALL SELECT file_name, line_no, received_at, 'vehicle_class' AS field, CASE WHEN (vehicle_class IS NULL OR vehicle_class IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN length(vehicle_class) > 100 THEN 'too_long' END AS reason, vehicle_class AS value FROM arrival_lines UNION ALL SELECT file_name, line_no, received_at, 'departed_at' AS field, CASE WHEN (departed_at IS NULL OR departed_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN (CASE WHEN NOT (departed_at IS NULL OR departed_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(departed_at, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})') AND CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 4) AS INTEGER) <= 23 AND CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 5) AS INTEGER) <= 59 AND CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER) >= 1 AND try(make_date(CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER), CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER), CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER))) IS NOT NULL THEN make_timestamp(CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER), CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER), CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER), CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 4) AS INTEGER), CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 5) AS INTEGER), 0) END) IS NULL THEN 'bad_time' END AS reason, departed_at AS value FROM arrival_lines UNION ALL SELECT file_name, line_no, received_at, 'arrived_at' AS field, CASE WHEN (arrived_at IS NULL OR arrived_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN (CASE WHEN NOT (arrived_at IS NULL OR arrived_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(arrived_at, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})') AND CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 4) AS INTEGER) <= 23 AND CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 5) AS INTEGER) <= 59 AND CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER) >= 1 AND try(make_date(CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER), CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER), CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER))) IS NOT NULL THEN make_timestamp(CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER), CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER), CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER), CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 4) AS INTEGER), CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 5) AS INTEGER), 0) END) IS NULL THEN 'bad_time' END AS reason, arrived_at AS value FROM arrival_lines UNION ALL SELECT file_name, line_no, received_at, 'passengers' AS field, CASE WHEN (passengers IS NULL OR passengers IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'missing' WHEN (CASE WHEN NOT (passengers IS NULL OR passengers IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(trim(passengers, ' '), '-?[0-9]+') THEN try_cast(trim(passengers, ' ') AS INTEGER) END) IS NULL THEN 'bad_number' END AS reason, passengers AS value FROM arrival_lines) WHERE reason IS NOT NULL
