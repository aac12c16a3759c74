SELECT rank() OVER (ORDER BY visit_at, clinic_id) AS list_rank, * EXCLUDE (first_received_at)
FROM file_visits
