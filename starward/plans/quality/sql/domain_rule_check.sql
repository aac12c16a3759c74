SELECT rule_name, row_id, count(*) AS row_count
FROM (
    SELECT 'visit_outside_calendar' AS rule_name, visit_id AS row_id FROM latest_visits
    WHERE year(visit_at) NOT BETWEEN 2005 AND 2025
    UNION ALL
    SELECT 'shift_outside_calendar', doctor_shift_id FROM latest_roster
    WHERE year(shift_date) NOT BETWEEN 2005 AND 2025
    UNION ALL
    SELECT 'visit_in_future', visit_id FROM latest_visits WHERE visit_at::DATE > extract_date
    UNION ALL
    SELECT 'shift_time_invalid', shift_id FROM shifts
    WHERE extract_date = (SELECT max(extract_date) FROM shifts)
        AND (shift_start NOT SIMILAR TO '([01][0-9]|2[0-3])(:[0-5][0-9]){2}'
            OR shift_end NOT SIMILAR TO '([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
    UNION ALL
    SELECT 'zip_out_of_range', patient_id FROM latest_patients WHERE zip_code < 1 OR zip_code > 99999
)
GROUP BY ALL
