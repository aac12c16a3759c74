WITH new AS (
    SELECT line_id, zip_code, nullif(lower(trim(COLUMNS('^(email|first_name|last_name|address)$'), ' ')), '')
    FROM judged_patient_lines
), known AS (
    SELECT patient_id, zip_code, nullif(lower(trim(COLUMNS('^(email|first_name|last_name|address)$'), ' ')), '')
    FROM latest_patients
), matches AS (
    SELECT line_id, patient_id, 'email' AS rule FROM new JOIN known USING (email) WHERE email LIKE '%@%'
    UNION ALL
    SELECT line_id, patient_id, 'name_address'
    FROM new JOIN known USING (first_name, last_name, address, zip_code)
)
SELECT line_id, first(m.patient_id ORDER BY rule, m.patient_id) AS patient_id, min(rule) AS match_rule,
    count(DISTINCT m.patient_id) AS match_count
FROM matches m
GROUP BY line_id
