SELECT strftime(visit_at, '%Y%m')::INT AS month_id,
    CASE
        WHEN visit_at IS NULL THEN 'no_date'
        WHEN year(visit_at) NOT BETWEEN 2005 AND 2025 THEN 'outside_calendar'
        WHEN charge IS NULL THEN 'no_charge'
        WHEN (clinic_id IN (SELECT clinic_id FROM dim_clinics)) IS NOT TRUE THEN 'clinic'
        WHEN (patient_id IN (SELECT patient_id FROM dim_patients)) IS NOT TRUE THEN 'patient'
        WHEN (doctor_id IN (SELECT doctor_id FROM dim_doctors)) IS NOT TRUE THEN 'doctor'
        WHEN (procedure_id IN (SELECT procedure_id FROM dim_procedures)) IS NOT TRUE THEN 'procedure'
        ELSE 'loaded'
    END AS outcome,
    count(*) AS visit_count, coalesce(sum(charge), 0) AS charge_total
FROM latest_visits
GROUP BY 1, 2
