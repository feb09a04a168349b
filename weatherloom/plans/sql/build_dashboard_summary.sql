SELECT country_code, country_name, continent, measurement_date, element,
    count(*) AS reading_count,
    sum(round(measurement_value * 10)) / 10 AS value_sum,
    min(measurement_value) AS value_min,
    max(measurement_value) AS value_max
FROM $build_fact_table GROUP BY ALL
