SELECT d.folder, d.file_date,
    count(*) FILTER (is_valid) AS valid_count, count(*) FILTER (NOT is_valid) AS invalid_count,
    count(*) FILTER (NOT is_well_formed) AS malformed_count, count(*) FILTER (email = '') AS empty_count
FROM dated_lines d LEFT JOIN judged_patient_lines USING (line_id)
WHERE d.kind = 'patients'
GROUP BY ALL
