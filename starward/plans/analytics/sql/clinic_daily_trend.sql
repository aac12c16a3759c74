WITH dated AS (
    SELECT clinic_id, visit_at::DATE AS visit_date, visit_id, charge FROM latest_visits
    WHERE clinic_id IS NOT NULL AND year(visit_at) BETWEEN 2005 AND 2025
), grid AS (
    SELECT clinic_id,
        unnest(generate_series(min(visit_date), max(visit_date), INTERVAL 1 DAY))::DATE AS visit_date
    FROM dated GROUP BY clinic_id
), days AS (
    SELECT clinic_id, visit_date, count(visit_id) AS visit_count, coalesce(sum(charge), 0) AS charge_total
    FROM grid LEFT JOIN dated USING (clinic_id, visit_date)
    GROUP BY ALL
)
SELECT d.*,
    sum(d.charge_total) OVER (PARTITION BY d.clinic_id ORDER BY d.visit_date RANGE INTERVAL 6 DAY PRECEDING)
        AS charge_7_days,
    sum(d.charge_total) OVER (PARTITION BY d.clinic_id, year(d.visit_date) ORDER BY d.visit_date)
        AS charge_year_to_date,
    earlier.charge_total AS charge_prior_year
FROM days d
LEFT JOIN days earlier ON earlier.clinic_id = d.clinic_id AND earlier.visit_date = d.visit_date - 364
