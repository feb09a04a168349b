WITH raw_observations AS $split_lines
SELECT file_year, line_no, line,
    CASE WHEN rejection IS NOT NULL THEN rejection
         WHEN field_count < 8 THEN 'too_few_fields'
         WHEN NOT regexp_full_match(coalesce(station_id, ''), '[A-Z0-9]{11}') THEN 'bad_station_id'
         WHEN measurement_date IS NULL THEN 'bad_date'
         WHEN year(measurement_date) != file_year THEN 'wrong_year'
         WHEN NOT regexp_full_match(coalesce(element, ''), '[A-Z0-9]{4}') THEN 'bad_element' END AS reason
FROM $dated_observations WHERE reason IS NOT NULL
