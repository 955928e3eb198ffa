WITH p AS (SELECT file_name, line_no, received_at, (CASE WHEN NOT (departed_at IS NULL OR departed_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(departed_at, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})') AND CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 4) AS INTEGER) <= 23 AND CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 5) AS INTEGER) <= 59 AND CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER) >= 1 AND try(make_date(CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER), CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER), CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER))) IS NOT NULL THEN make_timestamp(CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER), CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER), CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER), CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 4) AS INTEGER), CAST(regexp_extract(departed_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 5) AS INTEGER), 0) END) AS departed, (CASE WHEN NOT (arrived_at IS NULL OR arrived_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(arrived_at, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})') AND CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER) >= 1 AND CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 4) AS INTEGER) <= 23 AND CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 5) AS INTEGER) <= 59 AND CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER) >= 1 AND try(make_date(CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER), CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER), CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER))) IS NOT NULL THEN make_timestamp(CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 3) AS INTEGER), CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 2) AS INTEGER), CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 1) AS INTEGER), CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 4) AS INTEGER), CAST(regexp_extract(arrived_at, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$', 5) AS INTEGER), 0) END) AS arrived,
                  (CASE WHEN NOT (passengers IS NULL OR passengers IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND regexp_full_match(trim(passengers, ' '), '-?[0-9]+') THEN try_cast(trim(passengers, ' ') AS INTEGER) END) AS passengers_int FROM arrival_lines)
SELECT *, CAST(arrived AS DATE) AS arrival_date,
       (departed IS NOT NULL AND arrived IS NOT NULL AND passengers_int IS NOT NULL) AS parsed FROM p
