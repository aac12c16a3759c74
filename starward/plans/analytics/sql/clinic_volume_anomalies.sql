WITH dated AS (
    SELECT clinic_id, visit_at::DATE AS visit_date, visit_id, extract_date FROM latest_visits
    WHERE clinic_id IS NOT NULL AND visit_date BETWEEN '2005-01-01' AND extract_date
), grid AS (
    SELECT clinic_id,
        unnest(generate_series(min(visit_date), max(extract_date), INTERVAL 1 DAY))::DATE AS visit_date
    FROM dated GROUP BY clinic_id
), days AS (
    SELECT clinic_id, visit_date, count(visit_id) AS visit_count
    FROM grid LEFT JOIN dated USING (clinic_id, visit_date)
    GROUP BY ALL
), usual AS (
    SELECT clinic_id, visit_date + 7 * weeks::INT AS visit_date,
        median(visit_count)::BIGINT AS usual_count,
        greatest(5, median(visit_count) / 2, 4 * mad(visit_count)) AS margin
    FROM days, range(1, 8) w (weeks)
    GROUP BY 1, 2
    HAVING count(*) = 7
)
SELECT clinic_id, visit_date, visit_count, usual_count,
    CASE WHEN visit_count > usual_count + margin THEN 'high'
        WHEN visit_count < usual_count - margin THEN 'low' ELSE 'normal' END AS verdict
FROM days JOIN usual USING (clinic_id, visit_date)
