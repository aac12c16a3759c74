SELECT shift_date, clinic_name, c.city AS clinic_city, c.state_code AS clinic_state,
    shift_id, shift_start, shift_end, doctor_id, d.full_name AS doctor_name, hours_worked
FROM shift_facts
JOIN dim_clinics c USING (clinic_id)
JOIN dim_doctors d USING (doctor_id)
