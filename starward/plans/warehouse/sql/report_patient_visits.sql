SELECT visit_at::DATE AS visit_date, patient_id, p.full_name AS patient_name,
    doctor_id, d.full_name AS doctor_name,
    clinic_id, clinic_name, c.city AS clinic_city, c.state_code AS clinic_state,
    procedure_id, procedure_name, procedure_desc, f.charge
FROM visit_facts f
JOIN dim_patients p USING (patient_id)
JOIN dim_doctors d USING (doctor_id)
JOIN dim_clinics c USING (clinic_id)
JOIN dim_procedures USING (procedure_id)
