WITH selected AS (
    SELECT filter_id, country_name, continent, measurement_year, measurement_value
    FROM dashboard_filters JOIN $build_fact_table
        ON (coalesce(len(countries), 0) = 0 OR list_contains(countries, country_code))
        AND (coalesce(len(continents), 0) = 0 OR list_contains(continents, continent))
        AND (start_date IS NULL OR measurement_date >= start_date)
        AND (end_date IS NULL OR measurement_date <= end_date)
    WHERE element = 'TMAX'
)
SELECT filter_id, 'country' AS tile, country_name AS region, NULL::INT AS measurement_year,
    avg(measurement_value) AS mean_tmax, count(*) AS reading_count
FROM selected GROUP BY filter_id, country_name
UNION ALL
SELECT filter_id, 'trend', continent, measurement_year, avg(measurement_value), count(*)
FROM selected WHERE measurement_year IS NOT NULL GROUP BY filter_id, continent, measurement_year
