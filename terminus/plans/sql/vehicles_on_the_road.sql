WITH t AS (
  SELECT DISTINCT trip_id, c.name AS company, v.name AS vehicle_class, departed_at, arrived_at, passengers
  FROM trips JOIN companies c USING (company_id) JOIN vehicle_classes v USING (vehicle_class_id)
  WHERE arrived_at > departed_at),
moments AS (SELECT DISTINCT company, vehicle_class, departed_at AS moment FROM t),
standing AS (
  SELECT m.company, m.vehicle_class, m.moment, count(*) AS vehicles, sum(t.passengers) AS on_board
  FROM moments m JOIN t ON t.company = m.company AND t.vehicle_class = m.vehicle_class
    AND t.departed_at <= m.moment AND t.arrived_at > m.moment
  GROUP BY ALL),
peaks AS (
  SELECT *, row_number() OVER (PARTITION BY company, vehicle_class ORDER BY vehicles DESC, moment) AS place FROM standing)
SELECT company, vehicle_class, n.trips, vehicles AS most_vehicles, moment AS first_at, on_board::BIGINT AS passengers_then
FROM peaks JOIN (SELECT company, vehicle_class, count(*) AS trips FROM t GROUP BY ALL) n USING (company, vehicle_class)
WHERE place = 1
