WITH stored AS (
    SELECT doctor_id, extract_date, struct_pack(full_name, email, city, state_code, zip_code) AS v
    FROM complete_doctors
)
SELECT h.extract_date AS run_date, id AS doctor_id,
    CASE WHEN old_from IS NULL THEN 'insert' WHEN new_from IS NULL THEN 'delete'
        WHEN old.v <> new.v THEN 'update' ELSE 'keep' END AS sync_action,
    unnest(coalesce(new.v, old.v))
FROM held_changes h
LEFT JOIN stored old ON old.doctor_id = id AND old.extract_date = old_from
LEFT JOIN stored new ON new.doctor_id = id AND new.extract_date = new_from
WHERE table_name = 'doctors'
