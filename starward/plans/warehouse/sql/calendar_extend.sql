WITH used AS (
    SELECT day, count(visit) AS visit_rows, count(shift) AS shift_rows
    FROM (
        SELECT visit_at::DATE AS day, 1 AS visit FROM latest_visits
        UNION ALL BY NAME SELECT shift_date AS day, 1 AS shift FROM latest_roster
    )
    GROUP BY day
), days AS (
    SELECT unnest(generate_series(
        make_date(least(2005, year(min(day))), 1, 1),
        make_date(greatest(2025, year(max(day))), 12, 31),
        INTERVAL 1 DAY
    ))::DATE AS day
    FROM used
)
SELECT strftime(day, '%Y%m%d')::INT AS date_key, strftime(day, '%A, %m-%d-%Y') AS full_date_name,
    strftime(day, '%Y%m')::INT AS month_id, strftime(day, '%B - %Y') AS month_name,
    year(day)::INT AS year_id, year(day) NOT BETWEEN 2005 AND 2025 AS is_added,
    coalesce(visit_rows, 0) AS visit_rows, coalesce(shift_rows, 0) AS shift_rows
FROM days LEFT JOIN used USING (day)
