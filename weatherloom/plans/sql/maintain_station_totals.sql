WITH merged AS $merged_observations
SELECT station_id, country_code, country_name, continent, measurement_year, measurement_month, element,
    count(*) AS reading_count, sum(round(measurement_value * 10)) / 10 AS value_sum
FROM (WITH raw_observations AS (SELECT * FROM merged) SELECT * FROM $build_fact_table) GROUP BY ALL
