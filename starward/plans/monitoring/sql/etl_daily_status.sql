WITH entries AS (
    SELECT *, logged_at::DATE AS log_date FROM log_entries
    WHERE logged_at IS NOT NULL AND etl_action IS NOT NULL
), grid AS (
    FROM (SELECT unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE AS log_date
          FROM entries),
        (SELECT DISTINCT etl_action FROM entries)
)
SELECT g.log_date, g.etl_action, count(log_id) AS attempts, count(*) FILTER (NOT is_success) AS failures,
    coalesce(arg_max(if(is_success, 1, -1), log_id), 0) AS status,
    last(log_message ORDER BY log_id) AS last_message,
    (SELECT (g.log_date - max(e.log_date))::INT FROM entries e
     WHERE e.is_success AND e.etl_action = g.etl_action AND e.log_date <= g.log_date
    ) AS days_since_success
FROM grid g LEFT JOIN entries USING (log_date, etl_action)
GROUP BY g.log_date, g.etl_action
