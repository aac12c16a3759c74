WITH cells AS (
    SELECT extract_date, strftime(visit_at, '%Y%m')::INT AS month_id, clinic_id,
        count(*) AS visits, coalesce(sum(charge), 0) AS charges
    FROM visits
    WHERE visit_at IS NOT NULL AND clinic_id IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT extract_date, previous_date, month_id, clinic_id,
        coalesce(visits, 0) AS visit_count, coalesce(charges, 0) AS charge_total
    FROM (FROM extract_dates, (SELECT DISTINCT month_id, clinic_id FROM cells) WHERE table_name = 'visits')
    LEFT JOIN cells USING (extract_date, month_id, clinic_id)
)
SELECT extract_date, month_id, clinic_id, visit_count, charge_total,
    visit_count - lag(visit_count, 1, 0) OVER cell AS count_change,
    charge_total - lag(charge_total, 1, 0) OVER cell AS charge_change,
    coalesce(month_id < strftime(previous_date, '%Y%m')::INT, false) AS is_restated
FROM grid
WINDOW cell AS (PARTITION BY month_id, clinic_id ORDER BY extract_date)
QUALIFY count_change <> 0 OR charge_change <> 0
