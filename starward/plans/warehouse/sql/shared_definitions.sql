-- The complete rows of every extract of each dimension's source, in their stored form.
complete_patients AS (
    SELECT patient_id, extract_date, concat(first_name, ' ', last_name)[:100] AS full_name,
        city[:100] AS city, state_code[:100] AS state_code, zip_code
    FROM patients
    WHERE city IS NOT NULL AND state_code IS NOT NULL AND zip_code IS NOT NULL
)

complete_doctors AS (
    SELECT doctor_id, extract_date, concat(first_name, ' ', last_name)[:100] AS full_name,
        email[:100] AS email, city[:100] AS city, state_code[:100] AS state_code,
        zip_code[:5] AS zip_code
    FROM doctors
    WHERE email IS NOT NULL AND city IS NOT NULL AND state_code IS NOT NULL AND zip_code IS NOT NULL
)

complete_clinics AS (
    SELECT clinic_id, extract_date, clinic_name[:100] AS clinic_name, city[:100] AS city,
        state_code[:100] AS state_code, zip_code[:5] AS zip_code
    FROM clinics
    WHERE COLUMNS(*) IS NOT NULL
)

complete_procedures AS (
    SELECT procedure_id, extract_date, procedure_name[:100] AS procedure_name,
        procedure_desc[:1000] AS procedure_desc, charge
    FROM procedure_catalog
    WHERE COLUMNS(*) IS NOT NULL
)

complete_shifts AS (
    SELECT *,
        epoch(try_cast(shift_start AS TIME))::INT AS start_second,
        epoch(try_cast(shift_end AS TIME))::INT AS end_second,
        end_second // 3600 - start_second // 3600 AS hours_worked,
        shift_end < shift_start AS is_overnight
    FROM shifts
    WHERE shift_start || ' ' || shift_end || ' ' SIMILAR TO '(([01][0-9]|2[0-3])(:[0-5][0-9]){2} ){2}'
)

-- A warehouse loaded once from the latest extracts.
dim_patients AS (FROM complete_patients WHERE extract_date = (SELECT max(extract_date) FROM patients))

dim_doctors AS (FROM complete_doctors WHERE extract_date = (SELECT max(extract_date) FROM doctors))

dim_clinics AS (FROM complete_clinics WHERE extract_date = (SELECT max(extract_date) FROM clinics))

dim_procedures AS (
    FROM complete_procedures WHERE extract_date = (SELECT max(extract_date) FROM procedure_catalog)
)

dim_shifts AS (FROM complete_shifts WHERE extract_date = (SELECT max(extract_date) FROM shifts))

visit_facts AS (
    FROM latest_visits
    WHERE charge IS NOT NULL AND year(visit_at) BETWEEN 2005 AND 2025
        AND clinic_id IN (SELECT clinic_id FROM dim_clinics)
        AND patient_id IN (SELECT patient_id FROM dim_patients)
        AND doctor_id IN (SELECT doctor_id FROM dim_doctors)
        AND procedure_id IN (SELECT procedure_id FROM dim_procedures)
)

unanimous_roster AS (
    FROM (SELECT DISTINCT * FROM doctor_shifts)
    QUALIFY count(*) OVER (PARTITION BY extract_date, doctor_shift_id) = 1
)

shift_facts AS (
    SELECT r.*, s.shift_start, s.shift_end, s.hours_worked, s.is_overnight
    FROM unanimous_roster r JOIN dim_shifts s USING (shift_id)
    WHERE r.extract_date = (SELECT max(extract_date) FROM doctor_shifts)
        AND year(shift_date) BETWEEN 2005 AND 2025
        AND clinic_id IN (SELECT clinic_id FROM dim_clinics)
        AND doctor_id IN (SELECT doctor_id FROM dim_doctors)
)

complete_ids AS (
    SELECT 'patients' AS table_name, extract_date, patient_id AS id FROM complete_patients
    UNION ALL SELECT 'doctors', extract_date, doctor_id FROM complete_doctors
    UNION ALL SELECT 'clinics', extract_date, clinic_id FROM complete_clinics
    UNION ALL SELECT 'procedure_catalog', extract_date, procedure_id FROM complete_procedures
    UNION ALL SELECT 'shifts', extract_date, shift_id FROM complete_shifts
)

-- The extracts that lack an id which the extract before had.
absences AS (
    SELECT e.table_name, e.extract_date, s.id
    FROM source_ids s
    JOIN extract_dates e ON e.table_name = s.table_name AND e.previous_date = s.extract_date
    EXCEPT
    FROM source_ids
)

-- The ids that a dimension holds after each extract, since when, and whose values they have.
held_ids AS (
    SELECT s.table_name, s.extract_date, s.id,
        min(c.extract_date) AS entered_on, max(c.extract_date) AS values_from
    FROM source_ids s
    JOIN complete_ids c
        ON c.table_name = s.table_name AND c.id = s.id AND c.extract_date <= s.extract_date
    WHERE NOT EXISTS (
        FROM absences a
        WHERE a.table_name = s.table_name AND a.id = s.id
            AND a.extract_date BETWEEN c.extract_date AND s.extract_date
    )
    GROUP BY ALL
)

held_in_run AS (FROM run_extracts JOIN held_ids USING (table_name, extract_date))

-- For each extract and id held before or after it, the extracts that supplied its values.
held_changes AS (
    SELECT table_name, extract_date, id, old.values_from AS old_from, new.values_from AS new_from
    FROM (
        SELECT e.table_name, e.extract_date, h.id, h.values_from
        FROM held_ids h
        JOIN extract_dates e ON e.table_name = h.table_name AND e.previous_date = h.extract_date
    ) old
    FULL JOIN held_ids new USING (table_name, extract_date, id)
)

patient_versions AS (
    SELECT * EXCLUDE (extract_date), extract_date AS start_date,
        least(
            lead(extract_date) OVER (PARTITION BY patient_id ORDER BY extract_date),
            (SELECT min(a.extract_date) FROM absences a
             WHERE table_name = 'patients' AND id = patient_id AND a.extract_date > v.extract_date)
        ) AS end_date
    FROM (
        SELECT new.*
        FROM held_changes h
        JOIN complete_patients new ON new.patient_id = id AND new.extract_date = h.extract_date
        LEFT JOIN complete_patients old ON old.patient_id = id AND old.extract_date = old_from
        WHERE table_name = 'patients'
            AND (old.full_name, old.city, old.state_code, old.zip_code)
                IS DISTINCT FROM (new.full_name, new.city, new.state_code, new.zip_code)
    ) v
)

-- The facts after each run. A dimension key is stood in for by its id and the day it was given.
visit_facts_by_run AS (
    SELECT r.run_date, v.*,
        concat_ws(' ', c.id, c.entered_on, p.patient_id, p.start_date, d.id, d.entered_on,
            x.id, x.entered_on) AS keys
    FROM run_extracts r
    JOIN visits v ON r.table_name = 'visits' AND v.extract_date = r.extract_date
    JOIN held_in_run c ON c.table_name = 'clinics' AND c.run_date = r.run_date AND c.id = clinic_id
    JOIN held_in_run d ON d.table_name = 'doctors' AND d.run_date = r.run_date AND d.id = doctor_id
    JOIN held_in_run x
        ON x.table_name = 'procedure_catalog' AND x.run_date = r.run_date AND x.id = procedure_id
    JOIN patient_versions p ON p.patient_id = v.patient_id AND p.start_date <= r.run_date
        AND r.run_date < coalesce(p.end_date, 'infinity')
    WHERE charge IS NOT NULL AND year(visit_at) BETWEEN 2005 AND 2025
)

shift_facts_by_run AS (
    SELECT r.run_date, u.*, times.hours_worked,
        concat_ws(' ', c.id, c.entered_on, s.id, s.entered_on, d.id, d.entered_on) AS keys
    FROM run_extracts r
    JOIN unanimous_roster u ON r.table_name = 'doctor_shifts' AND u.extract_date = r.extract_date
    JOIN held_in_run c ON c.table_name = 'clinics' AND c.run_date = r.run_date AND c.id = clinic_id
    JOIN held_in_run d ON d.table_name = 'doctors' AND d.run_date = r.run_date AND d.id = doctor_id
    JOIN held_in_run s ON s.table_name = 'shifts' AND s.run_date = r.run_date AND s.id = u.shift_id
    JOIN complete_shifts times ON times.shift_id = s.id AND times.extract_date = s.values_from
    WHERE year(shift_date) BETWEEN 2005 AND 2025
)

duties AS (
    SELECT *,
        shift_date + to_seconds(start_second) AS starts_at,
        shift_date + is_overnight::INT + to_seconds(end_second) AS ends_at
    FROM (SELECT DISTINCT doctor_id, clinic_id, shift_date, shift_id FROM latest_roster)
    JOIN dim_shifts USING (shift_id)
    WHERE doctor_id IS NOT NULL AND clinic_id IS NOT NULL AND shift_date IS NOT NULL
)
