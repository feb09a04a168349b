SELECT station_id, element, min(measurement_date) AS first_date, max(measurement_date) AS last_date,
    count(DISTINCT measurement_date) AS day_count, count(*) AS row_count,
    count(DISTINCT measurement_date) / (max(measurement_date) - min(measurement_date) + 1) AS coverage
FROM $stage_measurements WHERE measurement_date IS NOT NULL GROUP BY ALL
