SELECT doctor_id,
    a.shift_date AS shift_date_a, a.shift_id AS shift_id_a, a.clinic_id AS clinic_id_a,
    b.shift_date AS shift_date_b, b.shift_id AS shift_id_b, b.clinic_id AS clinic_id_b,
    date_diff('second', greatest(a.starts_at, b.starts_at), least(a.ends_at, b.ends_at)) AS overlap_seconds
FROM duties a JOIN duties b USING (doctor_id)
WHERE (a.shift_date, a.shift_id, a.clinic_id) < (b.shift_date, b.shift_id, b.clinic_id)
    AND overlap_seconds > 0
