-- A fact was last inserted by the earliest run since which every run has had it with these keys.
WITH runs AS (SELECT run_date, rank() OVER (ORDER BY run_date DESC) AS age FROM run_extracts GROUP BY 1),
unbroken AS (
    FROM shift_facts_by_run JOIN runs USING (run_date)
    QUALIFY age = row_number() OVER (PARTITION BY doctor_shift_id, keys ORDER BY age)
)
SELECT doctor_shift_id, strftime(shift_date, '%Y%m%d')::INT AS date_key,
    clinic_id, shift_id, doctor_id, hours_worked,
    min(run_date) OVER (PARTITION BY doctor_shift_id) AS inserted_on
FROM unbroken
QUALIFY age = 1
