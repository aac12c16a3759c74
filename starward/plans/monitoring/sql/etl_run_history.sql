WITH numbered AS (
    SELECT *, count(*) FILTER (etl_action = 'fill_dim_dates') OVER (ORDER BY log_id) AS load_no
    FROM log_entries
), marked AS (
    SELECT *, log_id = max(log_id) OVER (PARTITION BY load_no, etl_action) AS is_last FROM numbered
)
SELECT min(log_id) AS first_log_id, count(*) AS entry_count,
    min(logged_at) AS started_at, max(logged_at) AS ended_at,
    count(DISTINCT etl_action) AS step_count,
    count(etl_action) FILTER (is_last AND NOT is_success) AS failed_steps,
    CASE WHEN failed_steps > 0 THEN 'failed' WHEN step_count < 8 THEN 'incomplete' ELSE 'ok' END AS outcome
FROM marked
GROUP BY load_no
