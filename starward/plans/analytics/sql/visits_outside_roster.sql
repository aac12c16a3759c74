SELECT visit_id, doctor_id, clinic_id, visit_at,
    CASE
        WHEN EXISTS (FROM duties d WHERE d.doctor_id = v.doctor_id
                     AND starts_at <= visit_at AND visit_at < ends_at) THEN 'other_clinic'
        WHEN EXISTS (FROM duties d WHERE d.doctor_id = v.doctor_id
                     AND shift_date = visit_at::DATE) THEN 'off_hours'
        ELSE 'not_rostered'
    END AS reason
FROM latest_visits v
WHERE visit_at IS NOT NULL AND doctor_id IS NOT NULL AND clinic_id IS NOT NULL
    AND NOT EXISTS (FROM duties d WHERE d.doctor_id = v.doctor_id AND d.clinic_id = v.clinic_id
                    AND starts_at <= visit_at AND visit_at < ends_at)
