SELECT level, region, avg(measurement_value) AS mean_tmax, count(*) AS reading_count
FROM (
    SELECT unnest(['country', 'continent', 'world']) AS level, unnest([country_name, continent, 'World']) AS region,
        measurement_value
    FROM $build_fact_table WHERE element = 'TMAX'
) GROUP BY ALL
