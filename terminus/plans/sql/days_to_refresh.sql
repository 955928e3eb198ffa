WITH first_delivery AS (
    SELECT file_name, min(received_at) AS received_at FROM arrival_lines GROUP BY file_name
), classified AS (
    SELECT l.*,
        (CASE WHEN NOT (l.departed_at IS NULL OR l.departed_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(l.departed_at, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})') AND CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 4) AS INTEGER) <= 23 AND CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 5) AS INTEGER) <= 59 AND CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER) >= 1 AND try(make_date(CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER), CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER), CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER))) IS NOT NULL THEN make_timestamp(CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER), CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER), CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER), CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 4) AS INTEGER), CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 5) AS INTEGER), 0) END) AS departed, (CASE WHEN NOT (l.arrived_at IS NULL OR l.arrived_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(l.arrived_at, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})') AND CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 4) AS INTEGER) <= 23 AND CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 5) AS INTEGER) <= 59 AND CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER) >= 1 AND try(make_date(CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER), CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER), CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER))) IS NOT NULL THEN make_timestamp(CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER), CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER), CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER), CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 4) AS INTEGER), CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 5) AS INTEGER), 0) END) AS arrived, (CASE WHEN NOT (l.passengers IS NULL OR l.passengers IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(trim(l.passengers, ' '), '-?[0-9]+') THEN try_cast(trim(l.passengers, ' ') AS INTEGER) END) AS passengers_int,
        CASE WHEN f.file_name IS NULL THEN 'redelivered'
             WHEN (l.terminal IS NULL OR l.terminal IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (l.company IS NULL OR l.company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (l.origin_city IS NULL OR l.origin_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (l.subregion IS NULL OR l.subregion IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (l.vehicle_class IS NULL OR l.vehicle_class IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (l.departed_at IS NULL OR l.departed_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (l.arrived_at IS NULL OR l.arrived_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR (l.passengers IS NULL OR l.passengers IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'incomplete'
             WHEN (CASE WHEN NOT (l.departed_at IS NULL OR l.departed_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(l.departed_at, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})') AND CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 4) AS INTEGER) <= 23 AND CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 5) AS INTEGER) <= 59 AND CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER) >= 1 AND try(make_date(CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER), CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER), CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER))) IS NOT NULL THEN make_timestamp(CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER), CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER), CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER), CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 4) AS INTEGER), CAST(regexp_extract(l.departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 5) AS INTEGER), 0) END) IS NULL OR (CASE WHEN NOT (l.arrived_at IS NULL OR l.arrived_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(l.arrived_at, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})') AND CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 4) AS INTEGER) <= 23 AND CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 5) AS INTEGER) <= 59 AND CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER) >= 1 AND try(make_date(CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER), CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER), CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER))) IS NOT NULL THEN make_timestamp(CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER), CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER), CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER), CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 4) AS INTEGER), CAST(regexp_extract(l.arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 5) AS INTEGER), 0) END) IS NULL OR (CASE WHEN NOT (l.passengers IS NULL OR l.passengers IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(trim(l.passengers, ' '), '-?[0-9]+') THEN try_cast(trim(l.passengers, ' ') AS INTEGER) END) IS NULL
                  OR (NOT (l.terminal IS NULL OR l.terminal IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND length(l.terminal) > 100) OR (NOT (l.company IS NULL OR l.company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND length(l.company) > 255) OR (NOT (l.origin_city IS NULL OR l.origin_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND length(l.origin_city) > 100) OR (NOT (l.subregion IS NULL OR l.subregion IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND length(l.subregion) > 100) OR (NOT (l.vehicle_class IS NULL OR l.vehicle_class IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND length(l.vehicle_class) > 100) THEN 'malformed'
             ELSE 'loadable' END AS status
    FROM arrival_lines l LEFT JOIN first_delivery f USING (file_name, received_at)
),
n AS (SELECT CAST(arrived AS DATE) AS arrival_date, CAST(count(*) AS BIGINT) AS new_trips FROM classified WHERE status = 'loadable' GROUP BY 1),
s AS (SELECT arrival_date, CAST(count(*) AS BIGINT) AS stored_rows, max(updated_at) AS latest_update FROM daily_stats GROUP BY 1)
SELECT n.arrival_date, n.new_trips, s.stored_rows, s.latest_update FROM n JOIN s USING (arrival_date)
