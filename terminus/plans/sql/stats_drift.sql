WITH a AS (
SELECT CAST(arrived_at AS DATE) AS arrival_date, terminal_id, company_id, CAST(count(*) AS BIGINT) AS total_trips,
       CAST(sum(passengers) AS BIGINT) AS total_passengers, CAST(sign(sum(date_diff('second', departed_at, arrived_at))) * ((abs(sum(date_diff('second', departed_at, arrived_at))) + 30 * count(*)) // (60 * count(*))) AS INTEGER) AS avg_minutes
FROM (SELECT DISTINCT ON (trip_id) * FROM trips) GROUP BY 1, 2, 3),
j AS (SELECT s.arrival_date AS s_day, s.terminal_id AS s_t, s.company_id AS s_c, s.total_trips AS stored_trips,
             s.total_passengers AS stored_passengers, s.avg_minutes AS stored_avg_minutes,
             a.arrival_date AS a_day, a.terminal_id AS a_t, a.company_id AS a_c, a.total_trips AS actual_trips,
             a.total_passengers AS actual_passengers, a.avg_minutes AS actual_avg_minutes
      FROM daily_stats s FULL OUTER JOIN a ON s.arrival_date = a.arrival_date AND s.terminal_id = a.terminal_id AND s.company_id = a.company_id)
SELECT coalesce(s_day, a_day) AS arrival_date, coalesce(s_t, a_t) AS terminal_id, coalesce(s_c, a_c) AS company_id,
       CASE WHEN s_day IS NULL THEN 'missing' WHEN a_day IS NULL THEN 'orphaned' ELSE 'changed' END AS status,
       stored_trips, stored_passengers, stored_avg_minutes, actual_trips, actual_passengers, actual_avg_minutes
FROM j
WHERE s_day IS NULL OR a_day IS NULL OR stored_trips <> actual_trips OR stored_passengers <> actual_passengers
   OR stored_avg_minutes IS DISTINCT FROM actual_avg_minutes
