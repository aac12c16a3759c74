WITH runs AS (
    SELECT run_date, extract_date, lag(extract_date) OVER (ORDER BY run_date) AS extract_before
    FROM run_extracts WHERE table_name = 'visits'
)
SELECT run_date, v.visit_id, v.patient_id, old.start_date AS old_start_date,
    old.city AS old_city, new.city AS new_city,
    old.zip_code AS old_zip_code, new.zip_code AS new_zip_code, v.charge
FROM runs
JOIN visits v USING (extract_date)
JOIN patient_versions old ON old.patient_id = v.patient_id AND old.end_date = run_date
JOIN patient_versions new ON new.patient_id = v.patient_id AND new.start_date = run_date
SEMI JOIN visits b
    ON b.visit_id = v.visit_id AND b.patient_id = v.patient_id AND b.extract_date = extract_before
