SELECT p.patient_id, start_date, (end_date IS NULL)::INT AS is_current,
    count(visit_id) AS fact_count, coalesce(sum(charge), 0) AS charge_total
FROM patient_versions p
LEFT JOIN (FROM visit_facts_by_run WHERE run_date = (SELECT max(run_date) FROM run_extracts)) f
    ON f.patient_id = if(end_date IS NULL, p.patient_id, NULL)
GROUP BY ALL
