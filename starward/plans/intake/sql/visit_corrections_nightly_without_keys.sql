WITH nights AS (
    SELECT *, row_number() OVER (ORDER BY run_date) AS night, lead(run_date) OVER (ORDER BY run_date) AS next_date
    FROM (SELECT DISTINCT received_at::DATE AS run_date FROM visit_lines)
),
in_force AS (
    SELECT run_date, night, next_date, folder, file_name, max(received_at) AS received_at
    FROM nights JOIN (SELECT DISTINCT folder, file_name, received_at FROM visit_lines)
        ON received_at::DATE <= run_date
    GROUP BY ALL
),
held AS (
    SELECT DISTINCT run_date, night, next_date,
        file_date + try_cast(trim(time_text) || ':00' AS TIME) AS visit_at,
        try_cast(clinic_text AS BIGINT) AS clinic_id,
        try_cast(patient_text AS BIGINT) AS patient_id,
        try_cast(doctor_text AS BIGINT) AS doctor_id,
        try_cast(procedure_text AS BIGINT) AS procedure_id,
        try_cast(charge_text AS DECIMAL(19, 4)) AS charge
    FROM in_force JOIN judged_visit_lines USING (folder, file_name, received_at)
    WHERE reason IS NULL
),
stays AS (
    SELECT *, night - row_number() OVER (
        PARTITION BY visit_at, clinic_id, patient_id, doctor_id, procedure_id, charge ORDER BY night
    ) AS stay
    FROM held
)
SELECT visit_at, clinic_id, patient_id, doctor_id, procedure_id, charge,
    min(run_date) AS loaded_on, last(next_date ORDER BY night) AS withdrawn_on
FROM stays
GROUP BY visit_at, clinic_id, patient_id, doctor_id, procedure_id, charge, stay
