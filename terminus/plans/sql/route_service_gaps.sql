WITH newest AS (SELECT max(arrived_at)::DATE AS newest FROM trips),
served AS (SELECT DISTINCT origin_city_id, terminal_id, company_id, arrived_at::DATE AS day FROM trips),
spans AS (
  SELECT origin_city_id, terminal_id, company_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days_served
  FROM served GROUP BY ALL),
missed AS (
  SELECT s.origin_city_id, s.terminal_id, s.company_id, d.day::DATE AS day
  FROM spans s, newest, LATERAL (SELECT unnest(generate_series(s.first_day, newest, INTERVAL 1 DAY)) AS day) d
  WHERE NOT EXISTS (FROM served x WHERE x.origin_city_id = s.origin_city_id AND x.terminal_id = s.terminal_id
                    AND x.company_id = s.company_id AND x.day = d.day)),
runs AS (
  SELECT *, day - row_number() OVER (PARTITION BY origin_city_id, terminal_id, company_id ORDER BY day)::INT AS run FROM missed),
gaps AS (
  SELECT origin_city_id, terminal_id, company_id, count(*)::INT AS longest_gap, min(day) AS gap_start
  FROM runs GROUP BY origin_city_id, terminal_id, company_id, run
  QUALIFY row_number() OVER (PARTITION BY origin_city_id, terminal_id, company_id ORDER BY count(*) DESC, min(day)) = 1)
SELECT origin_city_id, terminal_id, company_id, first_day, last_day, days_served, coalesce(longest_gap, 0) AS longest_gap,
  gap_start, (newest - last_day)::INT AS days_silent
FROM spans LEFT JOIN gaps USING (origin_city_id, terminal_id, company_id), newest
