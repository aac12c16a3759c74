WITH texts AS (
    SELECT 'patients' AS table_name, extract_date, patient_id AS source_id,
        concat(first_name, ' ', last_name) AS full_name, city, state_code
    FROM patients
    UNION ALL BY NAME
    SELECT 'doctors' AS table_name, extract_date, doctor_id AS source_id,
        concat(first_name, ' ', last_name) AS full_name, email, city, state_code, zip_code
    FROM doctors
    UNION ALL BY NAME
    SELECT 'clinics' AS table_name, extract_date, clinic_id AS source_id,
        clinic_name, city, state_code, zip_code
    FROM clinics
    UNION ALL BY NAME
    SELECT 'procedure_catalog' AS table_name, extract_date, procedure_id AS source_id,
        procedure_name, procedure_desc
    FROM procedure_catalog
)
SELECT table_name, extract_date, source_id, column_name, length(text)::INT AS source_length,
    CASE column_name WHEN 'zip_code' THEN 5 WHEN 'procedure_desc' THEN 1000 ELSE 100 END AS max_length,
    text[:max_length] AS kept_text
FROM texts UNPIVOT (text FOR column_name IN (
    full_name, email, city, state_code, zip_code, clinic_name, procedure_name, procedure_desc
))
WHERE source_length > max_length
