SELECT DISTINCT terminal_id, company_id FROM trips WHERE CAST(arrived_at AS DATE) = DATE '2024-11-25'
