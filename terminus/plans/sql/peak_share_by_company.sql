WITH x AS (
    SELECT c.name AS company, CAST(sum(passengers) AS BIGINT) AS total_passengers,
           CAST(sum(CASE WHEN (hour(arrived_at) BETWEEN 6 AND 9 OR hour(arrived_at) BETWEEN 16 AND 19) THEN passengers ELSE 0 END) AS BIGINT) AS peak_passengers
    FROM (SELECT DISTINCT ON (trip_id) * FROM trips) t JOIN companies c USING (company_id) GROUP BY 1)
SELECT company, total_passengers, peak_passengers, (CASE WHEN total_passengers <> 0 THEN CAST(CAST(sign(peak_passengers) * sign(total_passengers) * ((abs(CAST(peak_passengers AS HUGEINT)) * 20000 + abs(total_passengers)) // (2 * abs(total_passengers))) AS DOUBLE) / 100 AS DECIMAL(5,2)) END) AS peak_share_pct FROM x
