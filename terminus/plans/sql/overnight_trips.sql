SELECT trip_id, terminal_id, company_id, departed_at, arrived_at,
       CAST(date_diff('day', CAST(departed_at AS DATE), CAST(arrived_at AS DATE)) AS INTEGER) AS days_spanned
FROM (SELECT DISTINCT ON (trip_id) * FROM trips) WHERE CAST(arrived_at AS DATE) > CAST(departed_at AS DATE)
