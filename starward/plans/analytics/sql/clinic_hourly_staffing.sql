WITH duty_hours AS (
    SELECT clinic_id, doctor_id, hour_start,
        date_diff('second', greatest(starts_at, hour_start), least(ends_at, hour_start + INTERVAL 1 HOUR))
            AS seconds
    FROM (
        SELECT *, unnest(range(date_trunc('hour', starts_at), ends_at, INTERVAL 1 HOUR)) AS hour_start
        FROM duties
    )
    WHERE seconds > 0
)
SELECT clinic_id, hour_start, count(DISTINCT doctor_id) AS doctor_count,
    coalesce(sum(seconds), 0)::BIGINT AS duty_seconds, count(visit_id) AS visit_count
FROM (
    FROM duty_hours
    UNION ALL BY NAME
    SELECT clinic_id, date_trunc('hour', visit_at) AS hour_start, visit_id FROM latest_visits
    WHERE clinic_id IS NOT NULL AND visit_at IS NOT NULL
)
GROUP BY ALL
