WITH dated AS (
    SELECT patient_id, extract_date, date_trunc('month', visit_at) AS month,
        min(date_trunc('month', visit_at)) OVER (PARTITION BY patient_id) AS cohort
    FROM latest_visits
    WHERE patient_id IS NOT NULL AND visit_at::DATE BETWEEN '2005-01-01' AND extract_date
), grid AS (
    SELECT cohort, count(DISTINCT patient_id) AS cohort_size,
        unnest(generate_series(cohort, max(extract_date), INTERVAL 1 MONTH)) AS month
    FROM dated GROUP BY cohort
)
SELECT strftime(cohort, '%Y%m')::INT AS cohort_month, date_diff('month', cohort, month)::INT AS months_since,
    cohort_size, count(DISTINCT patient_id) AS active_patients, active_patients / cohort_size AS retention
FROM grid LEFT JOIN dated USING (cohort, month)
GROUP BY cohort, month, cohort_size
