WITH x AS (SELECT file_name, received_at, ((terminal IS NULL OR terminal IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (company IS NULL OR company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (origin_city IS NULL OR origin_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (subregion IS NULL OR subregion IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (vehicle_class IS NULL OR vehicle_class IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (departed_at IS NULL OR departed_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (arrived_at IS NULL OR arrived_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (passengers IS NULL OR passengers IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS inc, (NOT ((terminal IS NULL OR terminal IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (company IS NULL OR company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (origin_city IS NULL OR origin_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (subregion IS NULL OR subregion IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (vehicle_class IS NULL OR vehicle_class IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (departed_at IS NULL OR departed_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (arrived_at IS NULL OR arrived_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (passengers IS NULL OR passengers IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AND ((CASE WHEN NOT (departed_at IS NULL OR departed_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(departed_at, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})') AND CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 4) AS INTEGER) <= 23 AND CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 5) AS INTEGER) <= 59 AND CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER) >= 1 AND try(make_date(CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER), CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER), CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER))) IS NOT NULL THEN make_timestamp(CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER), CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER), CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER), CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 4) AS INTEGER), CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 5) AS INTEGER), 0) END) IS NULL OR (CASE WHEN NOT (arrived_at IS NULL OR arrived_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(arrived_at, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})') AND CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 4) AS INTEGER) <= 23 AND CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 5) AS INTEGER) <= 59 AND CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER) >= 1 AND try(make_date(CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER), CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER), CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER))) IS NOT NULL THEN make_timestamp(CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER), CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER), CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER), CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 4) AS INTEGER), CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 5) AS INTEGER), 0) END) IS NULL OR (CASE WHEN NOT (passengers IS NULL OR passengers IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(trim(passengers, ' '), '-?[0-9]+') THEN try_cast(trim(passengers, ' ') AS INTEGER) END) IS NULL OR (NOT (terminal IS NULL OR terminal IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND length(terminal) > 100) OR (NOT (company IS NULL OR company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND length(company) > 255) OR (NOT (origin_city IS NULL OR origin_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND length(origin_city) > 100) OR (NOT (subregion IS NULL OR subregion IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND length(subregion) > 100) OR (NOT (vehicle_class IS NULL OR vehicle_class IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND length(vehicle_class) > 100))) AS mal, (CASE WHEN NOT (arrived_at IS NULL OR arrived_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(arrived_at, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})') AND CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 4) AS INTEGER) <= 23 AND CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 5) AS INTEGER) <= 59 AND CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER) >= 1 AND try(make_date(CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER), CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER), CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER))) IS NOT NULL THEN make_timestamp(CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER), CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER), CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER), CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 4) AS INTEGER), CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 5) AS INTEGER), 0) END) AS arr FROM arrival_lines)
SELECT file_name, received_at, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE inc) AS BIGINT) AS incomplete,
       CAST(count(*) FILTER (WHERE mal) AS BIGINT) AS malformed,
       CAST(count(*) - count(*) FILTER (WHERE inc) - count(*) FILTER (WHERE mal) AS BIGINT) AS loadable,
       min(arr) AS first_arrival, max(arr) AS last_arrival
FROM x GROUP BY 1, 2
