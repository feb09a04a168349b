SELECT continent, measurement_year, avg(measurement_value) AS mean_tmax, count(*) AS reading_count,
    count(DISTINCT measurement_date) AS day_count
FROM $build_fact_table WHERE element = 'TMAX' AND measurement_date IS NOT NULL GROUP BY ALL
