SELECT doctor_id, strftime(shift_date, '%Y%m')::INT AS month_id,
    count(*) AS duty_count, count(*) FILTER (is_overnight) AS overnight_count,
    sum(d.hours_worked)::BIGINT AS hours_worked,
    sum(d.hours_worked + 24 * is_overnight::INT)::BIGINT AS hours_corrected,
    sum(date_diff('second', starts_at, ends_at))::BIGINT AS clock_seconds
FROM duties d
GROUP BY ALL
