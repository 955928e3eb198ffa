SELECT 'terminals' AS dimension, terminal_id AS member_id, name FROM terminals WHERE terminal_id NOT IN (SELECT terminal_id FROM trips)
UNION ALL SELECT 'companies', company_id, name FROM companies WHERE company_id NOT IN (SELECT company_id FROM trips)
UNION ALL SELECT 'cities', city_id, name FROM cities WHERE city_id NOT IN (SELECT origin_city_id FROM trips)
UNION ALL SELECT 'vehicle_classes', vehicle_class_id, name FROM vehicle_classes WHERE vehicle_class_id NOT IN (SELECT vehicle_class_id FROM trips)
UNION ALL SELECT 'subregions', subregion_id, name FROM subregions WHERE subregion_id NOT IN
    (SELECT c.subregion_id FROM cities c WHERE c.city_id IN (SELECT origin_city_id FROM trips))
