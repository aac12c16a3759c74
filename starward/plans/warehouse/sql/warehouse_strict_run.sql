WITH steps (step, source, needs) AS (VALUES
    ('dim_dates', NULL, []), ('dim_patients', 'patients', []), ('dim_procedures', 'procedure_catalog', []),
    ('dim_clinics', 'clinics', []), ('dim_shifts', 'shifts', []), ('dim_doctors', 'doctors', []),
    ('fact_doctor_shifts', 'doctor_shifts', ['clinics', 'shifts', 'doctors']),
    ('fact_visits', 'visits', ['clinics', 'patients', 'doctors', 'procedure_catalog'])
),
seen AS (FROM run_extracts JOIN source_ids USING (table_name, extract_date)),
members AS (FROM seen WHERE table_name NOT IN ('visits', 'doctor_shifts')),
runs AS (
    SELECT run_date, coalesce(list(DISTINCT bad.table_name) FILTER (bad.id IS NOT NULL), []) AS failed
    FROM (SELECT DISTINCT run_date FROM run_extracts)
    LEFT JOIN (FROM members ANTI JOIN complete_ids USING (table_name, extract_date, id)) bad
        USING (run_date)
    GROUP BY run_date
),
outcomes AS (
    SELECT *, max(run_date) FILTER (outcome = 'synced') OVER (PARTITION BY step ORDER BY run_date) AS holds
    FROM (
        SELECT run_date, step, source,
            CASE WHEN list_contains(failed, source) THEN 'failed'
                WHEN list_has_any(failed, needs) THEN 'skipped' ELSE 'synced' END AS outcome
        FROM runs, steps
    )
),
-- One row for each row that a step would store if it synced in a run.
stored (holds, source) AS (
    SELECT run_date, table_name FROM members
    UNION ALL
    SELECT run_date, table_name FROM run_extracts JOIN visits USING (extract_date)
    WHERE table_name = 'visits' AND charge IS NOT NULL AND year(visit_at) BETWEEN 2005 AND 2025
        AND (run_date, 'clinics', clinic_id) IN (SELECT (run_date, table_name, id) FROM members)
        AND (run_date, 'patients', patient_id) IN (SELECT (run_date, table_name, id) FROM members)
        AND (run_date, 'doctors', doctor_id) IN (SELECT (run_date, table_name, id) FROM members)
        AND (run_date, 'procedure_catalog', procedure_id)
            IN (SELECT (run_date, table_name, id) FROM members)
    UNION ALL
    SELECT run_date, table_name FROM run_extracts JOIN unanimous_roster USING (extract_date)
    WHERE table_name = 'doctor_shifts' AND year(shift_date) BETWEEN 2005 AND 2025
        AND (run_date, 'clinics', clinic_id) IN (SELECT (run_date, table_name, id) FROM members)
        AND (run_date, 'shifts', shift_id) IN (SELECT (run_date, table_name, id) FROM members)
        AND (run_date, 'doctors', doctor_id) IN (SELECT (run_date, table_name, id) FROM members)
)
SELECT run_date, step, outcome, if(outcome = 'synced', 1, -1) AS status,
    if(step = 'dim_dates', 7670, count(stored.source)) AS row_count
FROM outcomes LEFT JOIN stored USING (holds, source)
GROUP BY run_date, step, outcome
