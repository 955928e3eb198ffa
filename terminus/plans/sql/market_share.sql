WITH totals AS (
SELECT tm.name AS terminal, c.name AS company, CAST(count(*) AS BIGINT) AS total_trips, CAST(sum(t.passengers) AS BIGINT) AS total_passengers
FROM (SELECT DISTINCT ON (trip_id) * FROM trips) t JOIN terminals tm USING (terminal_id) JOIN companies c USING (company_id)
GROUP BY tm.name, c.name),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY terminal ORDER BY total_passengers DESC, company) AS company_rank,
           sum(total_passengers) OVER (PARTITION BY terminal) AS terminal_total
    FROM totals)
SELECT terminal, CAST(company_rank AS INTEGER) AS company_rank, company, CAST(total_trips AS BIGINT) AS total_trips,
       CAST(total_passengers AS BIGINT) AS total_passengers, (CASE WHEN terminal_total <> 0 THEN CAST(CAST(sign(total_passengers) * sign(terminal_total) * ((abs(CAST(total_passengers AS HUGEINT)) * 20000 + abs(terminal_total)) // (2 * abs(terminal_total))) AS DOUBLE) / 100 AS DECIMAL(5,2)) END) AS market_share_pct
FROM ranked ORDER BY terminal, company_rank
