SELECT continent, measurement_month,
    avg(measurement_value) FILTER (element = 'TMAX') AS mean_tmax,
    avg(measurement_value) FILTER (element = 'TMIN') AS mean_tmin,
    count(*) FILTER (element = 'TMAX') AS tmax_count, count(*) FILTER (element = 'TMIN') AS tmin_count
FROM $build_fact_table WHERE element IN ('TMAX', 'TMIN') AND measurement_date IS NOT NULL GROUP BY ALL
