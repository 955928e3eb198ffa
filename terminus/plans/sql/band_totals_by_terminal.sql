WITH b AS (
    SELECT tm.name AS terminal, CASE WHEN (hour(arrived_at) BETWEEN 6 AND 9 OR hour(arrived_at) BETWEEN 16 AND 19) THEN 'peak' ELSE 'off_peak' END AS band,
           CAST(count(*) AS BIGINT) AS trips, CAST(sum(passengers) AS BIGINT) AS passengers
    FROM (SELECT DISTINCT ON (trip_id) * FROM trips) t JOIN terminals tm USING (terminal_id) GROUP BY 1, 2),
w AS (SELECT *, sum(passengers) OVER (PARTITION BY terminal) AS terminal_total FROM b)
SELECT terminal, band, trips, passengers, (CASE WHEN terminal_total <> 0 THEN CAST(CAST(sign(passengers) * sign(terminal_total) * ((abs(CAST(passengers AS HUGEINT)) * 20000 + abs(terminal_total)) // (2 * abs(terminal_total))) AS DOUBLE) / 100 AS DECIMAL(5,2)) END) AS share_pct FROM w
