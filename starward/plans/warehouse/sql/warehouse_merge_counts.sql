WITH runs AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run FROM run_extracts GROUP BY 1
),
steps (step, table_name) AS (VALUES
    ('dim_dates', NULL), ('dim_patients', 'patients'), ('dim_procedures', 'procedure_catalog'),
    ('dim_clinics', 'clinics'), ('dim_shifts', 'shifts'), ('dim_doctors', 'doctors'),
    ('fact_doctor_shifts', 'doctor_shifts'), ('fact_visits', 'visits')
),
contents (table_name, values_from, id, content) AS (
    SELECT 'clinics', extract_date, clinic_id, (clinic_name, city, state_code, zip_code)::VARCHAR
    FROM complete_clinics
    UNION ALL
    SELECT 'doctors', extract_date, doctor_id, (full_name, email, city, state_code, zip_code)::VARCHAR
    FROM complete_doctors
    UNION ALL
    SELECT 'procedure_catalog', extract_date, procedure_id, (procedure_name, procedure_desc, charge)::VARCHAR
    FROM complete_procedures
    UNION ALL
    SELECT 'shifts', extract_date, shift_id, (start_second, end_second)::VARCHAR FROM complete_shifts
),
-- Each table's rows after each run: what a row is matched by, and what can be updated in it.
stored (run_date, table_name, identity, content) AS (
    SELECT run_date, table_name, id::VARCHAR, content
    FROM held_in_run JOIN contents USING (table_name, values_from, id)
    UNION ALL
    SELECT run_date, 'patients', concat(patient_id, ' ', start_date), if(end_date <= run_date, 'closed', 'open')
    FROM runs JOIN patient_versions ON start_date <= run_date
    UNION ALL
    SELECT run_date, 'visits', concat(visit_id, ' ', keys), (visit_at::DATE, charge)::VARCHAR
    FROM visit_facts_by_run
    UNION ALL
    SELECT run_date, 'doctor_shifts', concat(doctor_shift_id, ' ', keys), (shift_date, hours_worked)::VARCHAR
    FROM shift_facts_by_run
),
actions AS (
    SELECT run_date, table_name,
        CASE WHEN old.content IS NULL THEN 'insert' WHEN new.content IS NULL THEN 'delete'
            WHEN old.content <> new.content THEN 'update' END AS action
    FROM (
        SELECT runs.run_date, table_name, identity, content
        FROM stored JOIN runs ON previous_run = stored.run_date
    ) old
    FULL JOIN stored new USING (run_date, table_name, identity)
    UNION ALL
    SELECT run_date, table_name, 'reject'
    FROM (
        SELECT run_date, table_name, id
        FROM run_extracts JOIN (FROM source_ids EXCEPT FROM complete_ids) USING (table_name, extract_date)
        EXCEPT SELECT run_date, 'visits', visit_id FROM visit_facts_by_run
        EXCEPT SELECT run_date, 'doctor_shifts', doctor_shift_id FROM shift_facts_by_run
    )
)
SELECT run_date, step, 1 AS status, step || if(step = 'dim_dates', ' filled', ' synced') AS message,
    if(step = 'dim_dates' AND previous_run IS NULL, 7670, count(*) FILTER (action = 'insert')) AS inserted,
    count(*) FILTER (action = 'update') AS updated,
    count(*) FILTER (action = 'delete') AS deleted,
    count(*) FILTER (action = 'reject') AS rejected
FROM (FROM runs, steps) LEFT JOIN actions USING (run_date, table_name)
GROUP BY run_date, previous_run, step
