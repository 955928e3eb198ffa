WITH d AS (SELECT file_name, received_at, count(*) AS n FROM arrival_lines GROUP BY 1, 2),
f AS (SELECT file_name, CAST(count(*) AS BIGINT) AS deliveries, min(received_at) AS first_received, max(received_at) AS last_received,
             CAST(arg_min(n, received_at) AS BIGINT) AS first_lines FROM d GROUP BY 1 HAVING count(*) > 1),
first_rows AS (SELECT l.* FROM arrival_lines l JOIN f ON l.file_name = f.file_name AND l.received_at = f.first_received),
later AS (SELECT l.*, f.first_lines FROM arrival_lines l JOIN f ON l.file_name = f.file_name AND l.received_at <> f.first_received),
cmp AS (SELECT later.file_name, later.received_at, later.first_lines, count(*) AS n,
               count(*) FILTER (WHERE fr.file_name IS NULL OR NOT (later.terminal IS NOT DISTINCT FROM fr.terminal AND later.company IS NOT DISTINCT FROM fr.company AND later.origin_city IS NOT DISTINCT FROM fr.origin_city AND later.subregion IS NOT DISTINCT FROM fr.subregion AND later.vehicle_class IS NOT DISTINCT FROM fr.vehicle_class AND later.departed_at IS NOT DISTINCT FROM fr.departed_at AND later.arrived_at IS NOT DISTINCT FROM fr.arrived_at AND later.passengers IS NOT DISTINCT FROM fr.passengers)) AS bad
        FROM later LEFT JOIN first_rows fr ON later.file_name = fr.file_name AND later.line_no = fr.line_no
        GROUP BY 1, 2, 3),
v AS (SELECT file_name, bool_and(bad = 0 AND n = first_lines) AS same_content FROM cmp GROUP BY 1)
SELECT f.file_name, f.deliveries, f.first_received, f.last_received, f.first_lines, coalesce(v.same_content, false) AS same_content
FROM f LEFT JOIN v USING (file_name)
