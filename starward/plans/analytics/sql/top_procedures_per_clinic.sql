SELECT clinic_id, year_id,
    row_number() OVER (clinic_year ORDER BY charge_total DESC, procedure_id)::INT AS charge_rank,
    procedure_id, procedure_name, visit_count, charge_total,
    charge_total / nullif(sum(charge_total) OVER clinic_year, 0) AS charge_share
FROM (
    SELECT clinic_id, year(visit_at)::INT AS year_id, procedure_id,
        count(*) AS visit_count, sum(charge) AS charge_total
    FROM visit_facts
    GROUP BY ALL
)
JOIN dim_procedures USING (procedure_id)
WINDOW clinic_year AS (PARTITION BY clinic_id, year_id)
QUALIFY charge_rank <= 10
