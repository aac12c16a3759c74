SELECT log_id, strftime(logged_at, '%A, %B %-d, %Y') AS log_date,
    strftime(logged_at, '%H:%M') AS log_time, etl_action, log_message
FROM etl_log
