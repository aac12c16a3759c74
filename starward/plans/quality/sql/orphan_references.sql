WITH pointers (table_name, column_name, target, id, row_id) AS (
    SELECT 'visits', 'clinic_id', 'clinics', clinic_id, visit_id FROM latest_visits
    UNION ALL SELECT 'visits', 'patient_id', 'patients', patient_id, visit_id FROM latest_visits
    UNION ALL SELECT 'visits', 'doctor_id', 'doctors', doctor_id, visit_id FROM latest_visits
    UNION ALL SELECT 'visits', 'procedure_id', 'procedure_catalog', procedure_id, visit_id FROM latest_visits
    UNION ALL SELECT 'doctor_shifts', 'clinic_id', 'clinics', clinic_id, doctor_shift_id FROM latest_roster
    UNION ALL SELECT 'doctor_shifts', 'doctor_id', 'doctors', doctor_id, doctor_shift_id FROM latest_roster
    UNION ALL SELECT 'doctor_shifts', 'shift_id', 'shifts', shift_id, doctor_shift_id FROM latest_roster
)
SELECT table_name, column_name, id AS missing_id, count(*) AS row_count, min(row_id) AS first_row_id,
    (SELECT max(extract_date) FROM source_ids s WHERE s.table_name = target AND s.id = p.id) AS last_seen
FROM pointers p
WHERE id IS NOT NULL AND NOT EXISTS (FROM latest_ids l WHERE l.table_name = target AND l.id = p.id)
GROUP BY table_name, column_name, target, id
