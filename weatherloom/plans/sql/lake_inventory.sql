SELECT file_year, count(*) AS row_count, count(DISTINCT station_id) AS station_count,
    min(measurement_date) AS first_date, max(measurement_date) AS last_date,
    count(DISTINCT measurement_date) AS day_count,
    count(*) FILTER (date IS NULL) AS undated_rows,
    count(*) FILTER (date IS NOT NULL AND measurement_date IS NULL) AS malformed_rows,
    count(*) FILTER (year(measurement_date) != file_year) AS misfiled_rows
FROM $dated_observations GROUP BY ALL
