SELECT visit_id, min(visit_id) OVER alike AS kept_visit_id, count(*) OVER alike AS copy_count,
    visit_at, clinic_id, charge
FROM latest_visits
WHERE COLUMNS(*) IS NOT NULL
WINDOW alike AS (PARTITION BY visit_at, clinic_id, patient_id, doctor_id, procedure_id, charge)
QUALIFY visit_id <> kept_visit_id
