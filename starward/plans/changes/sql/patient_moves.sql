WITH places AS (
    SELECT patient_id, extract_date, [lower(trim(city, ' ')), lower(trim(state_code, ' '))] AS place
    FROM patients
    WHERE city IS NOT NULL AND state_code IS NOT NULL
), traced AS (
    SELECT *, list(place) OVER (
        PARTITION BY patient_id ORDER BY extract_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS earlier
    FROM places
)
SELECT extract_date, earlier[-1][1] AS from_city, earlier[-1][2] AS from_state,
    place[1] AS to_city, place[2] AS to_state,
    count(*) AS patient_count, count(*) FILTER (list_contains(earlier, place)) AS returning_count
FROM traced
WHERE earlier[-1] <> place
GROUP BY ALL
