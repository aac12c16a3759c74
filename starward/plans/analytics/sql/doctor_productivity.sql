WITH worked AS (
    SELECT doctor_id, strftime(shift_date, '%Y%m')::INT AS month_id, count(*) AS shifts,
        sum(hours_worked + 24 * is_overnight::INT)::BIGINT AS hours
    FROM shift_facts GROUP BY ALL
), billed AS (
    SELECT doctor_id, strftime(visit_at, '%Y%m')::INT AS month_id, count(*) AS visits,
        count(DISTINCT patient_id) AS patients, sum(charge) AS charges
    FROM visit_facts GROUP BY ALL
)
SELECT doctor_id, month_id, coalesce(shifts, 0) AS shift_count, coalesce(hours, 0) AS hours_corrected,
    coalesce(visits, 0) AS visit_count, coalesce(patients, 0) AS patient_count,
    coalesce(charges, 0) AS charge_total, charge_total / nullif(hours, 0) AS charge_per_hour
FROM worked FULL JOIN billed USING (doctor_id, month_id)
