SELECT tm.name AS terminal, c.name AS company, s.total_trips, s.total_passengers, s.avg_minutes, s.updated_at
FROM daily_stats s JOIN terminals tm USING (terminal_id) JOIN companies c USING (company_id)
WHERE s.arrival_date = DATE '2024-11-25'
ORDER BY terminal, s.total_passengers DESC, company
