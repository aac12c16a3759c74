WITH runs AS (SELECT DISTINCT run_date FROM run_extracts),
stored (run_date, source, charge) AS (
    SELECT run_date, table_name, NULL FROM held_in_run WHERE table_name <> 'patients'
    UNION ALL SELECT run_date, 'patients', NULL FROM runs JOIN patient_versions ON start_date <= run_date
    UNION ALL SELECT run_date, 'doctor_shifts', NULL FROM shift_facts_by_run
    UNION ALL SELECT run_date, 'visits', charge FROM visit_facts_by_run
),
steps (step_no, step, source) AS (VALUES
    (1, 'dim_dates', NULL), (2, 'dim_patients', 'patients'), (3, 'dim_procedures', 'procedure_catalog'),
    (4, 'dim_clinics', 'clinics'), (5, 'dim_shifts', 'shifts'), (6, 'dim_doctors', 'doctors'),
    (7, 'fact_doctor_shifts', 'doctor_shifts'), (8, 'fact_visits', 'visits')
)
SELECT run_date, step, step_no, 1 AS status,
    if(step_no = 1, 7670, count(stored.source)) AS row_count,
    if(step_no = 8, coalesce(sum(charge), 0), NULL) AS charge_total
FROM (FROM runs, steps) LEFT JOIN stored USING (run_date, source)
GROUP BY run_date, step, step_no
