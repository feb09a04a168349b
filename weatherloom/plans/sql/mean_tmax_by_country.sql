SELECT country_name, continent, avg(measurement_value) AS mean_tmax, count(*) AS reading_count,
    count(DISTINCT station_id) AS station_count
FROM $build_fact_table WHERE element = 'TMAX' AND measurement_year BETWEEN 2020 AND 2024 GROUP BY ALL
