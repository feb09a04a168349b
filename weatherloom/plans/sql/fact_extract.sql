SELECT * FROM $build_fact_table
WHERE country_code IN ('IN', 'US', 'UK') AND continent IN ('Asia', 'North America') AND element = 'TMAX'
    AND measurement_year = 2022
