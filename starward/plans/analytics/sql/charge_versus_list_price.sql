SELECT clinic_id, v.procedure_id, count(*) AS visit_count,
    count(*) FILTER (p.charge IS NULL) AS unpriced_count,
    count(*) FILTER (v.charge < p.charge) AS below_count,
    count(*) FILTER (v.charge = p.charge) AS at_count,
    count(*) FILTER (v.charge > p.charge) AS above_count,
    coalesce(sum(v.charge) FILTER (p.charge IS NOT NULL), 0) AS billed_total,
    coalesce(sum(p.charge), 0) AS list_total
FROM latest_visits v
ASOF LEFT JOIN (FROM procedure_catalog WHERE charge IS NOT NULL) p
    ON p.procedure_id = v.procedure_id AND visit_at::DATE >= p.extract_date
WHERE visit_at IS NOT NULL AND clinic_id IS NOT NULL
    AND v.procedure_id IS NOT NULL AND v.charge IS NOT NULL
GROUP BY ALL
