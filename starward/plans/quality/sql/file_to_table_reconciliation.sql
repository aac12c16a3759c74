WITH stored AS (
    SELECT DISTINCT visit_at, clinic_id, patient_id, doctor_id, procedure_id, charge
    FROM latest_visits
    WHERE visit_at::DATE IN (SELECT visit_at::DATE FROM file_visits)
)
SELECT visit_at::DATE AS visit_date, clinic_id,
    count(*) FILTER (f.visit_at = s.visit_at) AS in_both,
    count(*) FILTER (s.visit_at IS NULL) AS only_in_files,
    count(*) FILTER (f.visit_at IS NULL) AS only_in_table,
    coalesce(sum(f.charge), 0) - coalesce(sum(s.charge), 0) AS charge_difference
FROM file_visits f
FULL JOIN stored s USING (visit_at, clinic_id, patient_id, doctor_id, procedure_id, charge)
GROUP BY 1, 2
