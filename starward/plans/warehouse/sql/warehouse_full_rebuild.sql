WITH stored (source, date_key) AS (
    SELECT table_name, NULL FROM complete_ids SEMI JOIN latest_ids USING (table_name, extract_date)
    UNION ALL SELECT 'doctor_shifts', strftime(shift_date, '%Y%m%d')::INT FROM shift_facts
    UNION ALL SELECT 'visits', strftime(visit_at, '%Y%m%d')::INT FROM visit_facts
)
SELECT t.name AS table_name, count(stored.source) AS row_count,
    (SELECT count(DISTINCT id) FROM latest_ids l WHERE l.table_name = t.source)
        - count(stored.source) AS rejected_ids,
    min(date_key) AS first_date_key, max(date_key) AS last_date_key
FROM (VALUES
    ('dim_patients', 'patients'), ('dim_procedures', 'procedure_catalog'), ('dim_clinics', 'clinics'),
    ('dim_shifts', 'shifts'), ('dim_doctors', 'doctors'),
    ('fact_doctor_shifts', 'doctor_shifts'), ('fact_visits', 'visits')
) t (name, source)
LEFT JOIN stored ON stored.source = t.source
GROUP BY t.name, t.source
UNION ALL
SELECT 'dim_dates', 7670, 0, 20050101, 20251231
