-- A fact was last inserted by the earliest run since which every run has had it with these keys.
WITH runs AS (SELECT run_date, rank() OVER (ORDER BY run_date DESC) AS age FROM run_extracts GROUP BY 1),
unbroken AS (
    FROM visit_facts_by_run JOIN runs USING (run_date)
    QUALIFY age = row_number() OVER (PARTITION BY visit_id, keys ORDER BY age)
)
SELECT visit_id, strftime(visit_at, '%Y%m%d')::INT AS date_key,
    clinic_id, patient_id, doctor_id, procedure_id, charge,
    min(run_date) OVER (PARTITION BY visit_id) AS inserted_on
FROM unbroken
QUALIFY age = 1
