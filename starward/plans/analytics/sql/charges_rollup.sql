SELECT ['month', 'year', NULL, 'all'][grouping(year_id, month_id) + 1] AS time_level,
    ['clinic', 'state', NULL, 'all'][grouping(clinic_state, clinic_id) + 1] AS place_level,
    year_id, month_id, clinic_state, clinic_id,
    count(*) AS visit_count, count(DISTINCT patient_id) AS patient_count, sum(charge) AS charge_total
FROM (
    SELECT year(visit_at)::INT AS year_id, strftime(visit_at, '%Y%m')::INT AS month_id,
        state_code AS clinic_state, clinic_id, patient_id, charge
    FROM visit_facts JOIN dim_clinics USING (clinic_id)
)
GROUP BY ROLLUP (year_id, month_id), ROLLUP (clinic_state, clinic_id)
HAVING count(*) > 0
