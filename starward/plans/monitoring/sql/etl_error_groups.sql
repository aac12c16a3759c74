SELECT etl_action,
    regexp_replace(regexp_replace(log_message, '''[^'']*''', '?', 'g'), '[0-9]+', '#', 'g')
        AS error_template,
    count(*) AS error_count, min(logged_at) AS first_at, max(logged_at) AS last_at,
    count(DISTINCT logged_at::DATE) AS day_count, min(log_id) AS example_log_id
FROM log_entries
WHERE log_message IS NOT NULL AND NOT is_success
GROUP BY ALL
