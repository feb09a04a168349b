WITH means AS (
    SELECT country_name, sum(round(measurement_value * 10)) / (10 * count(*)) AS mean_tmax
    FROM $build_fact_table WHERE element = 'TMAX' AND measurement_year BETWEEN 2020 AND 2024 GROUP BY ALL
)
SELECT * FROM (
    SELECT 'hottest' AS ranking, (row_number() OVER (ORDER BY mean_tmax DESC, country_name))::INT AS place, * FROM means
    UNION ALL SELECT 'coldest', (row_number() OVER (ORDER BY mean_tmax, country_name))::INT, * FROM means
) WHERE place <= 5
