SELECT extract_date, doctor_shift_id, count(*) AS row_count,
    count(DISTINCT (shift_date, shift_id, clinic_id, doctor_id)) AS variant_count,
    if(variant_count = 1, 'repeat', 'conflict') AS problem,
    if(count(DISTINCT [shift_date]) > 1, ['shift_date'], [])
        || if(count(DISTINCT [shift_id]) > 1, ['shift_id'], [])
        || if(count(DISTINCT [clinic_id]) > 1, ['clinic_id'], [])
        || if(count(DISTINCT [doctor_id]) > 1, ['doctor_id'], []) AS differing_columns
FROM doctor_shifts
GROUP BY extract_date, doctor_shift_id
HAVING count(*) > 1
