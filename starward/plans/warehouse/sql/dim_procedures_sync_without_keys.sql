WITH stored AS (
    SELECT procedure_id, extract_date, struct_pack(procedure_name, procedure_desc, charge) AS v
    FROM complete_procedures
)
SELECT h.extract_date AS run_date, id AS procedure_id,
    CASE WHEN old_from IS NULL THEN 'insert' WHEN new_from IS NULL THEN 'delete'
        WHEN old.v <> new.v THEN 'update' ELSE 'keep' END AS sync_action,
    unnest(coalesce(new.v, old.v))
FROM held_changes h
LEFT JOIN stored old ON old.procedure_id = id AND old.extract_date = old_from
LEFT JOIN stored new ON new.procedure_id = id AND new.extract_date = new_from
WHERE table_name = 'procedure_catalog'
