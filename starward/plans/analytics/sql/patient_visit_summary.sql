WITH past AS (FROM latest_visits WHERE visit_at::DATE BETWEEN '2005-01-01' AND extract_date),
main_doctors AS (
    SELECT patient_id, doctor_id AS main_doctor_id FROM past
    WHERE doctor_id IS NOT NULL
    GROUP BY patient_id, doctor_id
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY count(*) DESC, doctor_id) = 1
)
SELECT patient_id, count(visit_id) AS visit_count,
    min(visit_at) AS first_visit_at, max(visit_at) AS last_visit_at,
    coalesce(sum(charge), 0) AS charge_total,
    list_sort(list(charge))[(count(charge) + 1) // 2] AS median_charge,
    any_value(main_doctor_id) AS main_doctor_id,
    last(clinic_id ORDER BY visit_at, visit_id) AS last_clinic_id
FROM latest_patients LEFT JOIN past USING (patient_id) LEFT JOIN main_doctors USING (patient_id)
GROUP BY patient_id
