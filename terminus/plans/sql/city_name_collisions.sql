WITH shared AS (
    SELECT name, CAST(count(DISTINCT subregion_id) AS BIGINT) AS subregions, list_sort(list(city_id)) AS city_ids
    FROM cities GROUP BY name HAVING count(DISTINCT subregion_id) >= 2)
SELECT s.name, s.subregions, CAST(s.city_ids AS INTEGER[]) AS city_ids,
       CAST((SELECT count(*) FROM (SELECT DISTINCT ON (trip_id) * FROM trips) t WHERE list_contains(s.city_ids, t.origin_city_id)) AS BIGINT) AS trips
FROM shared s
