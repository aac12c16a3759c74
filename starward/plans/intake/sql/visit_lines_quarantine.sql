SELECT line_id, folder, file_name, line_no, reason,
    CASE reason WHEN 'time' THEN time_text WHEN 'clinic' THEN clinic_text
        WHEN 'patient' THEN patient_text WHEN 'doctor' THEN doctor_text
        WHEN 'procedure' THEN procedure_text WHEN 'charge' THEN charge_text END AS bad_value,
    line_text
FROM judged_visit_lines
WHERE reason IS NOT NULL
