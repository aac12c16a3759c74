SELECT * EXCLUDE (returns_later), visit_count > 0 OR shift_count > 0 AS is_blocked, returns_later
FROM (
    SELECT table_name, extract_date, id AS source_id,
        (SELECT count(*) FROM visits v
         WHERE v.extract_date = (SELECT max(e.extract_date) FROM extract_dates e
                                 WHERE e.table_name = 'visits' AND e.extract_date < a.extract_date)
            AND a.id = CASE a.table_name WHEN 'clinics' THEN clinic_id WHEN 'doctors' THEN doctor_id
                WHEN 'procedure_catalog' THEN procedure_id END) AS visit_count,
        (SELECT count(DISTINCT doctor_shift_id) FROM doctor_shifts r
         WHERE r.extract_date = (SELECT max(e.extract_date) FROM extract_dates e
                                 WHERE e.table_name = 'doctor_shifts' AND e.extract_date < a.extract_date)
            AND a.id = CASE a.table_name WHEN 'clinics' THEN clinic_id WHEN 'doctors' THEN doctor_id
                WHEN 'shifts' THEN shift_id END) AS shift_count,
        EXISTS (FROM source_ids s
                WHERE s.table_name = a.table_name AND s.id = a.id AND s.extract_date > a.extract_date
        ) AS returns_later
    FROM absences a
    WHERE table_name IN ('clinics', 'doctors', 'procedure_catalog', 'shifts')
)
