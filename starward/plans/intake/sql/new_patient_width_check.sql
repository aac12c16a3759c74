SELECT line_id, field_name, if(max_length IS NULL, 'not_a_number', 'too_long') AS problem,
    field_value, length(field_value)::INT AS field_length, max_length
FROM (
    SELECT line_id, zip_code, unnest(f) AS field_value,
        unnest(['FName', 'LName', 'Email', 'Address', 'City', 'State', 'ZipCode']) AS field_name,
        unnest([28, 29, 100, 97, 72, 50, NULL]) AS max_length
    FROM judged_patient_lines
    WHERE is_well_formed
)
WHERE length(field_value) > max_length OR (field_name = 'ZipCode' AND zip_code IS NULL)
