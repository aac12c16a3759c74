SELECT patient_id, full_name, city, state_code, zip_code, start_date, end_date,
    (end_date IS NULL)::INT AS is_current
FROM patient_versions
