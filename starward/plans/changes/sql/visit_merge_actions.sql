WITH keyed AS (
    SELECT extract_date, visit_id, [clinic_id, patient_id, doctor_id, procedure_id]::VARCHAR AS ids,
        struct_pack(clinic_id, patient_id, doctor_id, procedure_id) AS pointers,
        strftime(visit_at, '%Y%m%d')::INT AS date_key, charge
    FROM visits
), old AS (
    SELECT keyed.* REPLACE (e.extract_date AS extract_date)
    FROM keyed JOIN extract_dates e ON table_name = 'visits' AND previous_date = keyed.extract_date
)
SELECT extract_date, visit_id,
    CASE WHEN old.ids IS NULL THEN 'insert' WHEN new.ids IS NULL THEN 'delete' ELSE 'update' END
        AS merge_action,
    unnest(coalesce(new.pointers, old.pointers)),
    old.date_key AS old_date_key, new.date_key AS new_date_key,
    old.charge AS old_charge, new.charge AS new_charge
FROM old FULL JOIN keyed new USING (extract_date, visit_id, ids)
WHERE extract_date > (SELECT min(extract_date) FROM visits)
    AND (merge_action <> 'update' OR old.date_key <> new.date_key OR old.charge <> new.charge)
