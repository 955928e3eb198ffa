WITH g AS (
SELECT CAST(arrived_at AS DATE) AS arrival_date, terminal_id, company_id, CAST(count(*) AS BIGINT) AS total_trips,
       CAST(sum(passengers) AS BIGINT) AS total_passengers, CAST(sign(sum(date_diff('second', departed_at, arrived_at))) * ((abs(sum(date_diff('second', departed_at, arrived_at))) + 30 * count(*)) // (60 * count(*))) AS INTEGER) AS avg_minutes
FROM (SELECT DISTINCT ON (trip_id) * FROM trips) GROUP BY 1, 2, 3),
k AS (SELECT DISTINCT arrival_date, terminal_id, company_id FROM daily_stats)
SELECT k.arrival_date, k.terminal_id, k.company_id, g.avg_minutes FROM k LEFT JOIN g USING (arrival_date, terminal_id, company_id)
