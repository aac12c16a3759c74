SELECT report, strftime(day, '%Y%m')::INT AS month_id,
    (SELECT max(extract_date) FROM source_ids) AS run_date,
    count(*) AS row_count, sum(amount) AS total, sum(length(text))::BIGINT AS text_chars
FROM (
    SELECT 'patient_visits' AS report, visit_at AS day, f.charge AS amount, procedure_desc AS text
    FROM visit_facts f JOIN dim_procedures USING (procedure_id)
    UNION ALL
    SELECT 'doctor_shifts', shift_date, hours_worked, clinic_name
    FROM shift_facts JOIN dim_clinics USING (clinic_id)
)
GROUP BY report, month_id
