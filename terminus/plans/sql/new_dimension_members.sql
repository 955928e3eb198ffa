SELECT 'terminal' AS dimension, terminal AS name, CAST(NULL AS VARCHAR) AS subregion, CAST(count(*) AS BIGINT) AS lines FROM arrival_lines WHERE (NOT (terminal IS NULL OR terminal IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND length(terminal) <= 100) AND terminal NOT IN (SELECT name FROM terminals) GROUP BY terminal UNION ALL SELECT 'company' AS dimension, company AS name, CAST(NULL AS VARCHAR) AS subregion, CAST(count(*) AS BIGINT) AS lines FROM arrival_lines WHERE (NOT (company IS NULL OR company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND length(company) <= 255) AND company NOT IN (SELECT name FROM companies) GROUP BY company UNION ALL SELECT 'subregion' AS dimension, subregion AS name, CAST(NULL AS VARCHAR) AS subregion, CAST(count(*) AS BIGINT) AS lines FROM arrival_lines WHERE (NOT (subregion IS NULL OR subregion IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND length(subregion) <= 100) AND subregion NOT IN (SELECT name FROM subregions) GROUP BY subregion UNION ALL SELECT 'vehicle_class' AS dimension, vehicle_class AS name, CAST(NULL AS VARCHAR) AS subregion, CAST(count(*) AS BIGINT) AS lines FROM arrival_lines WHERE (NOT (vehicle_class IS NULL OR vehicle_class IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND length(vehicle_class) <= 100) AND vehicle_class NOT IN (SELECT name FROM vehicle_classes) GROUP BY vehicle_class UNION ALL SELECT 'city' AS dimension, origin_city AS name, subregion, CAST(count(*) AS BIGINT) AS lines FROM arrival_lines l
WHERE (NOT (origin_city IS NULL OR origin_city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND length(origin_city) <= 100) AND (NOT (subregion IS NULL OR subregion IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND length(subregion) <= 100)
  AND NOT EXISTS (SELECT 1 FROM cities c JOIN subregions s USING (subregion_id) WHERE c.name = l.origin_city AND s.name = l.subregion)
GROUP BY origin_city, subregion
