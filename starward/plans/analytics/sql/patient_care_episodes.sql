WITH gaps AS (
    SELECT *, visit_at::DATE AS day,
        day - lag(day) OVER (PARTITION BY patient_id ORDER BY visit_at) AS gap
    FROM latest_visits
    WHERE patient_id IS NOT NULL AND year(visit_at) BETWEEN 2005 AND 2025
), numbered AS (
    SELECT *,
        count(*) FILTER (gap IS NULL OR gap > 30) OVER (PARTITION BY patient_id ORDER BY day)::INT
            AS episode_no
    FROM gaps
)
SELECT patient_id, episode_no, min(day) AS first_date, max(day) AS last_date,
    count(*) AS visit_count, count(DISTINCT day) AS visit_days, count(DISTINCT doctor_id) AS doctor_count,
    coalesce(sum(charge), 0) AS charge_total,
    (min(day) - lag(max(day)) OVER (PARTITION BY patient_id ORDER BY episode_no))::INT
        AS days_since_previous
FROM numbered
GROUP BY patient_id, episode_no
