WITH RECURSIVE known AS (
    SELECT patient_id, zip_code, nullif(lower(trim(COLUMNS('^(email|first_name|last_name|address)$'), ' ')), '')
    FROM latest_patients
), links (a, b) AS (
    SELECT x.patient_id, y.patient_id FROM known x JOIN known y USING (email) WHERE email LIKE '%@%'
    UNION
    SELECT x.patient_id, y.patient_id
    FROM known x JOIN known y USING (first_name, last_name, address, zip_code)
), reached (patient_id, other) AS (
    SELECT patient_id, patient_id FROM known
    UNION
    SELECT patient_id, b FROM reached JOIN links ON a = other
)
SELECT patient_id, min(other) AS person_id, count(*) AS cluster_size FROM reached GROUP BY patient_id
