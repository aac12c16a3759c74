WITH deliveries AS (
    SELECT kind, folder, file_name, received_at,
        regexp_replace(any_value(line_text) FILTER (line_no = 1), '^\x{FEFF}', '') AS header_text,
        count(*) FILTER (line_no > 1) AS data_lines
    FROM dated_lines
    GROUP BY ALL
), compared AS (
    SELECT *,
        [if(name SIMILAR TO '[ -~]*', lower(trim(name, ' ')), name)
         FOR name IN string_split(header_text, ',')] AS found,
        string_split(CASE
            WHEN kind = 'patients' THEN 'fname,lname,email,address,city,state,zipcode'
            WHEN folder = 'harbor' THEN 'time,patient,doctor,procedure,charge'
            WHEN folder = 'meadow' THEN 'time,patient,clinic,doctor,procedure,charge'
            WHEN folder = 'summit' THEN 'time,clinic,patient,doctor,procedure,charge'
        END, ',') AS declared
    FROM deliveries
)
SELECT kind, folder, file_name, received_at, header_text,
    CASE WHEN declared IS NULL THEN 'unknown_folder' WHEN header_text IS NULL THEN 'no_header'
        WHEN found = declared THEN 'ok' WHEN list_sort(found) = list_sort(declared) THEN 'reordered'
        ELSE 'different' END AS verdict,
    data_lines
FROM compared
