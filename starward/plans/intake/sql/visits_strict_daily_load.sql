WITH days AS (
    SELECT d.file_date, count(j.line_id) AS data_lines, count(reason) AS bad_lines
    FROM dated_lines d LEFT JOIN judged_visit_lines j USING (line_id)
    WHERE d.kind = 'visits' AND d.file_date IS NOT NULL
    GROUP BY ALL
)
SELECT file_date, if(bad_lines = 0, 1, -1) AS status, data_lines, bad_lines,
    count(visit_at) AS visit_count, coalesce(sum(charge), 0) AS charge_total
FROM days LEFT JOIN file_visits ON visit_at::DATE = if(bad_lines = 0, file_date, NULL)
GROUP BY ALL
