WITH reported (run_date, report, clinic_id, doctor_id, amount) AS (
    SELECT run_date, 'patient_visits', clinic_id, doctor_id, charge FROM visit_facts_by_run
    UNION ALL SELECT run_date, 'doctor_shifts', clinic_id, doctor_id, hours_worked FROM shift_facts_by_run
),
totals AS (
    SELECT r.run_date, report, clinic_name, count(*) AS row_count,
        count(DISTINCT doctor_id) AS doctor_count, sum(amount) AS total
    FROM reported r
    JOIN held_in_run h ON h.table_name = 'clinics' AND h.run_date = r.run_date AND h.id = r.clinic_id
    JOIN complete_clinics c ON c.clinic_id = h.id AND c.extract_date = h.values_from
    GROUP BY ALL
),
last_run AS (SELECT max(run_date) AS day FROM run_extracts)
SELECT run_date, 'final' AS stage, * EXCLUDE (run_date) FROM totals
UNION ALL
SELECT (FROM last_run), 'interrupted', * EXCLUDE (run_date) FROM totals
WHERE run_date = (SELECT max(run_date) FROM run_extracts WHERE run_date < (FROM last_run))
