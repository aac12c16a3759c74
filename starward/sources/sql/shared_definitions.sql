latest_visits AS (FROM visits QUALIFY extract_date = max(extract_date) OVER ())

latest_roster AS (FROM doctor_shifts QUALIFY extract_date = max(extract_date) OVER ())

latest_patients AS (FROM patients QUALIFY extract_date = max(extract_date) OVER ())

-- The id of every row of every extract of the seven operational tables.
source_ids AS (
    SELECT 'visits' AS table_name, extract_date, visit_id AS id FROM visits
    UNION ALL SELECT 'doctor_shifts', extract_date, doctor_shift_id FROM doctor_shifts
    UNION ALL SELECT 'patients', extract_date, patient_id FROM patients
    UNION ALL SELECT 'doctors', extract_date, doctor_id FROM doctors
    UNION ALL SELECT 'clinics', extract_date, clinic_id FROM clinics
    UNION ALL SELECT 'procedure_catalog', extract_date, procedure_id FROM procedure_catalog
    UNION ALL SELECT 'shifts', extract_date, shift_id FROM shifts
)

latest_ids AS (FROM source_ids QUALIFY extract_date = max(extract_date) OVER (PARTITION BY table_name))

extract_dates AS (
    SELECT *, lag(extract_date) OVER (PARTITION BY table_name ORDER BY extract_date) AS previous_date
    FROM (SELECT DISTINCT table_name, extract_date FROM source_ids)
)

-- For each run, the extract that it sees of each table.
run_extracts AS (
    SELECT run.extract_date AS run_date, e.table_name, max(e.extract_date) AS extract_date
    FROM extract_dates run JOIN extract_dates e ON e.extract_date <= run.extract_date
    GROUP BY ALL
)

dated_lines AS (
    SELECT *,
        CASE WHEN regexp_matches(file_name, '^[0-9]{8}') AND file_name NOT LIKE '0000%'
            THEN try_strptime(file_name[:8], '%Y%m%d')::DATE END AS file_date
    FROM (SELECT 'visits' AS kind, * FROM visit_lines UNION ALL SELECT 'patients', * FROM patient_lines)
)

visit_fields AS (
    SELECT *,
        len(f) = CASE folder WHEN 'harbor' THEN 5 WHEN 'meadow' THEN 6 WHEN 'summit' THEN 6 END AS fits,
        f[1] AS time_text,
        CASE folder WHEN 'harbor' THEN '1' WHEN 'meadow' THEN f[3] ELSE f[2] END AS clinic_text,
        CASE folder WHEN 'summit' THEN f[3] ELSE f[2] END AS patient_text,
        f[-3] AS doctor_text,
        f[-2] AS procedure_text,
        f[-1] AS charge_text
    FROM (SELECT *, string_split(line_text, ',') AS f FROM dated_lines)
    WHERE kind = 'visits' AND line_no > 1
)

judged_visit_lines AS (
    SELECT *,
        CASE
            WHEN fits IS NULL THEN 'folder'
            WHEN file_date IS NULL THEN 'file_date'
            WHEN NOT fits THEN 'field_count'
            WHEN trim(time_text, ' ') NOT SIMILAR TO '([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]' THEN 'time'
            WHEN trim(clinic_text, ' ') NOT SIMILAR TO '[0-9]{1,18}' THEN 'clinic'
            WHEN trim(patient_text, ' ') NOT SIMILAR TO '[0-9]{1,18}' THEN 'patient'
            WHEN trim(doctor_text, ' ') NOT SIMILAR TO '[0-9]{1,18}' THEN 'doctor'
            WHEN trim(procedure_text, ' ') NOT SIMILAR TO '[0-9]{1,18}' THEN 'procedure'
            WHEN trim(charge_text, ' ') NOT SIMILAR TO '-?[0-9]{1,15}(\.[0-9]{1,4})?' THEN 'charge'
        END AS reason
    FROM visit_fields
)

-- The distinct visits of all well-formed lines.
file_visits AS (
    SELECT
        file_date + try_cast(trim(time_text) || ':00' AS TIME) AS visit_at,
        try_cast(clinic_text AS BIGINT) AS clinic_id,
        try_cast(patient_text AS BIGINT) AS patient_id,
        try_cast(doctor_text AS BIGINT) AS doctor_id,
        try_cast(procedure_text AS BIGINT) AS procedure_id,
        try_cast(charge_text AS DECIMAL(19, 4)) AS charge,
        count(*) AS line_count,
        min(received_at) AS first_received_at
    FROM judged_visit_lines
    WHERE reason IS NULL
    GROUP BY ALL
)

unstored_visits AS (
    SELECT visit_at, clinic_id, patient_id, doctor_id, procedure_id, charge FROM file_visits
    EXCEPT
    SELECT visit_at, clinic_id, patient_id, doctor_id, procedure_id, charge FROM latest_visits
)

patient_fields AS (
    SELECT *, f IS NOT NULL AS is_well_formed,
        f[1] AS first_name, f[2] AS last_name, f[3] AS email, f[4] AS address,
        f[5] AS city, f[6] AS state_code, f[7] AS zip_text
    FROM (
        SELECT *,
            CASE WHEN line_text || ',' SIMILAR TO '(("([^"]|"")*"|[^,"]*),){7}' THEN [
                if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
            ] END AS f
        FROM dated_lines
        WHERE kind = 'patients' AND line_no > 1
    )
)

judged_patient_lines AS (
    SELECT *,
        coalesce(regexp_full_match(email,
            '([\pL\pN_\.-]+)@((\[[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.)|(([\pL\pN_-]+\.)+))([a-zA-Z]{2,4}|[0-9]{1,3})(\]?)'
        ), false) AS is_valid,
        CASE WHEN trim(zip_text, ' ') SIMILAR TO '[0-9]{1,9}' THEN zip_text::INT END AS zip_code,
        is_valid AND zip_code IS NOT NULL
            AND length(first_name) <= 28 AND length(last_name) <= 29 AND length(email) <= 100
            AND length(address) <= 97 AND length(city) <= 72 AND length(state_code) <= 50 AS loads
    FROM patient_fields
)

log_entries AS (
    SELECT *,
        coalesce(regexp_matches(log_message, ' ([sS][yY][nN][cC]|[fF][iI][lL][lL])[eE][dD]$'), false)
            AS is_success
    FROM etl_log
)
