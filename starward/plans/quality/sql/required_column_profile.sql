WITH records (table_name, extract_date, record) AS (
    SELECT 'visits', extract_date, to_json(t) FROM visits t
    UNION ALL SELECT 'doctor_shifts', extract_date, to_json(t) FROM doctor_shifts t
    UNION ALL SELECT 'patients', extract_date, to_json(t) FROM patients t
    UNION ALL SELECT 'doctors', extract_date, to_json(t) FROM doctors t
    UNION ALL SELECT 'clinics', extract_date, to_json(t) FROM clinics t
    UNION ALL SELECT 'procedure_catalog', extract_date, to_json(t) FROM procedure_catalog t
    UNION ALL SELECT 'shifts', extract_date, to_json(t) FROM shifts t
), cells AS (
    SELECT table_name, extract_date, unnest(map_entries(record::MAP(VARCHAR, VARCHAR))[3:]) AS cell
    FROM records
)
SELECT *, NOT (is_required AND null_count > 0) AS passed
FROM (
    SELECT table_name, extract_date, cell.key AS column_name, count(*) AS row_count,
        count(*) FILTER (cell.value IS NULL) AS null_count,
        count(*) FILTER (cell.value SIMILAR TO ' *') AS blank_count,
        table_name || '.' || cell.key NOT IN (
            'patients.first_name', 'patients.last_name', 'patients.email', 'patients.address',
            'doctors.first_name', 'doctors.last_name'
        ) AS is_required
    FROM cells
    GROUP BY ALL
)
