WITH supplied AS (
    SELECT DISTINCT file_date AS visit_date, try_cast(trim(time_text) || ':00' AS TIME),
        try_cast(clinic_text AS BIGINT) AS clinic_id, try_cast(patient_text AS BIGINT),
        try_cast(doctor_text AS BIGINT), try_cast(procedure_text AS BIGINT),
        try_cast(charge_text AS DECIMAL(19, 4)) AS charge
    FROM judged_visit_lines
    SEMI JOIN (SELECT folder, file_name, max(received_at) AS received_at FROM visit_lines GROUP BY ALL)
        USING (folder, file_name, received_at)
    WHERE reason IS NULL
), both_sides AS (
    SELECT visit_date, clinic_id, charge, true AS from_file FROM supplied
    UNION ALL SELECT visit_at::DATE, clinic_id, charge, false FROM latest_visits
)
SELECT visit_date, clinic_id, replaced, count(*) FILTER (NOT from_file) AS previous_count,
    count(*) FILTER (from_file = replaced) AS visit_count,
    coalesce(sum(charge) FILTER (from_file = replaced), 0) AS charge_total
FROM (SELECT *, bool_or(from_file) OVER (PARTITION BY visit_date, clinic_id) AS replaced FROM both_sides)
GROUP BY ALL
