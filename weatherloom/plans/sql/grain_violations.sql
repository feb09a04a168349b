SELECT station_id, measurement_date, element, count(*) AS row_count,
    count(DISTINCT measurement_value) AS distinct_values,
    min(measurement_value) AS value_min, max(measurement_value) AS value_max
FROM $build_fact_table GROUP BY ALL HAVING count(*) > 1
