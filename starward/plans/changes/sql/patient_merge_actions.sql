WITH listed AS (
    SELECT extract_date, patient_id,
        [first_name, last_name, email, address, city, state_code, zip_code::VARCHAR] AS v
    FROM patients
), old AS (
    SELECT e.extract_date, patient_id, v
    FROM listed JOIN extract_dates e ON table_name = 'patients' AND previous_date = listed.extract_date
), compared AS (
    SELECT extract_date, patient_id, old.v AS a, new.v AS b,
        ['first_name', 'last_name', 'email', 'address', 'city', 'state_code', 'zip_code'] AS names
    FROM old FULL JOIN listed new USING (extract_date, patient_id)
    WHERE extract_date > (SELECT min(extract_date) FROM patients)
)
SELECT extract_date, patient_id,
    CASE WHEN a IS NULL THEN 'insert' WHEN b IS NULL THEN 'delete'
        WHEN changed_columns <> [] THEN 'update' ELSE 'keep' END AS merge_action,
    changed_columns, null_columns
FROM (
    SELECT *,
        [names[i] FOR i IN range(1, 8) IF a[i] <> b[i]] AS changed_columns,
        [names[i] FOR i IN range(1, 8) IF len(a) = len(b) AND (a[i] IS NULL) <> (b[i] IS NULL)]
            AS null_columns
    FROM compared
)
