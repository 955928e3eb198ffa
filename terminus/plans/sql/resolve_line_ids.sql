WITH tm AS (SELECT name, min(terminal_id) AS id FROM terminals GROUP BY 1),
co AS (SELECT name, min(company_id) AS id FROM companies GROUP BY 1),
su AS (SELECT name, min(subregion_id) AS id FROM subregions GROUP BY 1),
vc AS (SELECT name, min(vehicle_class_id) AS id FROM vehicle_classes GROUP BY 1),
ci AS (SELECT name, subregion_id, min(city_id) AS id FROM cities GROUP BY 1, 2)
SELECT l.file_name, l.line_no, l.received_at, tm.id AS terminal_id, co.id AS company_id, su.id AS subregion_id,
       ci.id AS origin_city_id, vc.id AS vehicle_class_id
FROM arrival_lines l
LEFT JOIN tm ON (CASE WHEN l.terminal IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE l.terminal END) = tm.name LEFT JOIN co ON (CASE WHEN l.company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE l.company END) = co.name
LEFT JOIN su ON (CASE WHEN l.subregion IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE l.subregion END) = su.name LEFT JOIN vc ON (CASE WHEN l.vehicle_class IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE l.vehicle_class END) = vc.name
LEFT JOIN ci ON (CASE WHEN l.origin_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE l.origin_city END) = ci.name AND su.id = ci.subregion_id
