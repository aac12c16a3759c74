WITH counted AS (
    FROM dated_lines WHERE folder IN ('harbor', 'meadow', 'summit') AND file_date IS NOT NULL
), expected AS (
    FROM (VALUES ('visits'), ('patients')) k (kind),
        (VALUES ('harbor'), ('meadow'), ('summit')) f (folder),
        (SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS file_date
         FROM counted)
)
SELECT kind, folder, file_date,
    count(DISTINCT (file_name, received_at)) FILTER (line_id IS NOT NULL) AS deliveries,
    count(*) FILTER (line_no > 1) AS data_lines,
    min(received_at) AS first_received_at,
    CASE WHEN min(received_at) IS NULL THEN 'missing'
        WHEN min(received_at) >= file_date + 2 THEN 'late' ELSE 'on_time' END AS status
FROM expected LEFT JOIN counted USING (kind, folder, file_date)
GROUP BY kind, folder, file_date
