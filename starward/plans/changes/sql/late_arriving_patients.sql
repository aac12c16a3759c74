WITH runs AS (
    SELECT DISTINCT extract_date AS run_date FROM extract_dates WHERE table_name IN ('visits', 'patients')
), seen AS (
    SELECT r.run_date, visit_id, v.patient_id, p.patient_id IS NOT NULL AS is_registered
    FROM runs
    JOIN run_extracts r USING (run_date)
    JOIN visits v ON r.table_name = 'visits' AND v.extract_date = r.extract_date
    LEFT JOIN (FROM run_extracts JOIN patients USING (extract_date) WHERE table_name = 'patients') p
        ON p.run_date = r.run_date AND p.patient_id = v.patient_id
), parked AS (
    SELECT visit_id, patient_id, run_date AS parked_on
    FROM seen
    QUALIFY run_date = min(run_date) OVER (PARTITION BY visit_id)
        AND patient_id IS NOT NULL AND NOT is_registered
), decisions AS (
    SELECT parked.visit_id, min(runs.run_date) AS resolved_on,
        arg_min(if(seen.visit_id IS NULL, 'withdrawn', 'released'), runs.run_date) AS outcome
    FROM parked
    JOIN runs ON runs.run_date > parked_on
    LEFT JOIN seen ON seen.visit_id = parked.visit_id AND seen.run_date = runs.run_date
    WHERE is_registered IS NOT FALSE
    GROUP BY ALL
)
SELECT parked.*, coalesce(outcome, 'waiting') AS outcome, resolved_on,
    (resolved_on - parked_on)::INT AS days_waited
FROM parked LEFT JOIN decisions USING (visit_id)
