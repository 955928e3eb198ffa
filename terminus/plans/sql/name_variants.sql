WITH m AS (
    SELECT 'terminals' AS dimension, CAST(NULL AS INTEGER) AS subregion_id, name FROM terminals
    UNION ALL SELECT 'companies', NULL, name FROM companies
    UNION ALL SELECT 'subregions', NULL, name FROM subregions
    UNION ALL SELECT 'cities', subregion_id, name FROM cities
    UNION ALL SELECT 'vehicle_classes', NULL, name FROM vehicle_classes)
SELECT dimension, subregion_id, lower(nfc_normalize(trim(name))) AS variant_key, CAST(count(*) AS BIGINT) AS members, list_sort(list(name)) AS names
FROM m GROUP BY 1, 2, 3 HAVING count(*) > 1
