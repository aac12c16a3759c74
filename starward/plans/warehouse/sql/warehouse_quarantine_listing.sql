WITH judged (table_name, source, extract_date, source_id, reason) AS (
    SELECT 'dim_patients', 'patients', extract_date, patient_id,
        CASE WHEN city IS NULL THEN 'no_city' WHEN state_code IS NULL THEN 'no_state_code'
            WHEN zip_code IS NULL THEN 'no_zip_code' END
    FROM patients
    UNION ALL
    SELECT 'dim_doctors', 'doctors', extract_date, doctor_id,
        CASE WHEN email IS NULL THEN 'no_email' WHEN city IS NULL THEN 'no_city'
            WHEN state_code IS NULL THEN 'no_state_code' WHEN zip_code IS NULL THEN 'no_zip_code' END
    FROM doctors
    UNION ALL
    SELECT 'dim_clinics', 'clinics', extract_date, clinic_id,
        CASE WHEN clinic_name IS NULL THEN 'no_clinic_name' WHEN city IS NULL THEN 'no_city'
            WHEN state_code IS NULL THEN 'no_state_code' WHEN zip_code IS NULL THEN 'no_zip_code' END
    FROM clinics
    UNION ALL
    SELECT 'dim_procedures', 'procedure_catalog', extract_date, procedure_id,
        CASE WHEN procedure_name IS NULL THEN 'no_procedure_name'
            WHEN procedure_desc IS NULL THEN 'no_procedure_desc' WHEN charge IS NULL THEN 'no_charge' END
    FROM procedure_catalog
    UNION ALL
    SELECT 'dim_shifts', 'shifts', extract_date, shift_id,
        CASE
            WHEN coalesce(shift_start, '') NOT SIMILAR TO '([01][0-9]|2[0-3])(:[0-5][0-9]){2}'
                THEN 'no_start_second'
            WHEN coalesce(shift_end, '') NOT SIMILAR TO '([01][0-9]|2[0-3])(:[0-5][0-9]){2}'
                THEN 'no_end_second'
        END
    FROM shifts
    UNION ALL
    SELECT 'fact_visits', 'visits', extract_date, visit_id,
        CASE
            WHEN visit_at IS NULL THEN 'no_date'
            WHEN year(visit_at) NOT BETWEEN 2005 AND 2025 THEN 'outside_calendar'
            WHEN charge IS NULL THEN 'no_charge'
            WHEN (clinic_id IN (SELECT clinic_id FROM dim_clinics)) IS NOT TRUE THEN 'clinic'
            WHEN (patient_id IN (SELECT patient_id FROM dim_patients)) IS NOT TRUE THEN 'patient'
            WHEN (doctor_id IN (SELECT doctor_id FROM dim_doctors)) IS NOT TRUE THEN 'doctor'
            WHEN (procedure_id IN (SELECT procedure_id FROM dim_procedures)) IS NOT TRUE THEN 'procedure'
        END
    FROM latest_visits
    UNION ALL
    SELECT 'fact_doctor_shifts', 'doctor_shifts', extract_date, doctor_shift_id,
        CASE
            WHEN count(*) OVER (PARTITION BY doctor_shift_id) > 1 THEN 'conflict'
            WHEN shift_date IS NULL THEN 'no_date'
            WHEN year(shift_date) NOT BETWEEN 2005 AND 2025 THEN 'outside_calendar'
            WHEN (clinic_id IN (SELECT clinic_id FROM dim_clinics)) IS NOT TRUE THEN 'clinic'
            WHEN (shift_id IN (SELECT shift_id FROM dim_shifts)) IS NOT TRUE THEN 'shift'
            WHEN (doctor_id IN (SELECT doctor_id FROM dim_doctors)) IS NOT TRUE THEN 'doctor'
        END
    FROM (SELECT DISTINCT * FROM latest_roster)
)
SELECT DISTINCT table_name, source_id, reason
FROM judged
WHERE reason IS NOT NULL
    AND extract_date = (SELECT max(extract_date) FROM extract_dates e WHERE e.table_name = source)
