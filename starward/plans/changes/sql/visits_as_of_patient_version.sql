SELECT visit_id, v.patient_id, visit_at::DATE AS visit_date, start_date, city, state_code, zip_code,
    is_current
FROM latest_visits v
LEFT JOIN (SELECT *, end_date IS NULL AS is_current FROM patient_versions) p
    ON p.patient_id = v.patient_id
    AND visit_at::DATE >= start_date AND visit_at::DATE < coalesce(end_date, 'infinity')
