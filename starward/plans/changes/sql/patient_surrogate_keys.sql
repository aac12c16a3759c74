WITH entries AS (
    SELECT p.patient_id, p.extract_date
    FROM patients p
    JOIN extract_dates e ON table_name = 'patients' AND e.extract_date = p.extract_date
    ANTI JOIN patients old ON old.patient_id = p.patient_id AND old.extract_date = previous_date
)
SELECT row_number() OVER (ORDER BY extract_date, patient_id) AS patient_key, patient_id,
    extract_date AS assigned_on,
    (SELECT min(a.extract_date) FROM absences a
     WHERE table_name = 'patients' AND id = patient_id AND a.extract_date > entries.extract_date
    ) AS retired_on
FROM entries
