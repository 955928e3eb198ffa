SELECT trip_id, CAST(hour(arrived_at) AS INTEGER) AS arrival_hour, CASE WHEN (hour(arrived_at) BETWEEN 6 AND 9 OR hour(arrived_at) BETWEEN 16 AND 19) THEN 'peak' ELSE 'off_peak' END AS band FROM (SELECT DISTINCT ON (trip_id) * FROM trips)
