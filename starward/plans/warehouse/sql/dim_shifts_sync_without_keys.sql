WITH stored AS (
    SELECT shift_id, extract_date, struct_pack(start_second, end_second) AS v FROM complete_shifts
)
SELECT h.extract_date AS run_date, id AS shift_id,
    CASE WHEN old_from IS NULL THEN 'insert' WHEN new_from IS NULL THEN 'delete'
        WHEN old.v <> new.v THEN 'update' ELSE 'keep' END AS sync_action,
    unnest(coalesce(new.v, old.v))
FROM held_changes h
LEFT JOIN stored old ON old.shift_id = id AND old.extract_date = old_from
LEFT JOIN stored new ON new.shift_id = id AND new.extract_date = new_from
WHERE table_name = 'shifts'
