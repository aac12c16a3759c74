SELECT table_name, extract_date, count(*) AS row_count, count(DISTINCT id) AS id_count,
    min(id) AS min_id, max(id) AS max_id, any_value(charge_total) AS charge_total
FROM source_ids
LEFT JOIN (
    SELECT 'visits' AS table_name, extract_date, coalesce(sum(charge), 0) AS charge_total
    FROM visits GROUP BY ALL
    UNION ALL
    SELECT 'procedure_catalog', extract_date, coalesce(sum(charge), 0)
    FROM procedure_catalog GROUP BY ALL
) USING (table_name, extract_date)
GROUP BY table_name, extract_date
