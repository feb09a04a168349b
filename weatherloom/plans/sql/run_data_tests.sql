WITH cells AS (
    SELECT 'measurements' AS model, * FROM (
        SELECT COLUMNS(['station_id', 'country_code', 'measurement_date', 'element', 'measurement_value',
            'unit'])::VARCHAR
        FROM $stage_measurements) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'stations', * FROM (
        SELECT COLUMNS(* EXCLUDE (elevation_m, station_name))::VARCHAR
        FROM $stage_stations) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'fact', * FROM (
        SELECT COLUMNS(* EXCLUDE (measurement_year, measurement_month, station_name, latitude, longitude,
            elevation_m))::VARCHAR
        FROM $build_fact_table) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
counted AS (SELECT model, column_name, value, count(*) AS row_count FROM cells GROUP BY ALL),
declared(model, column_name, test, accepted) AS (
    SELECT 'measurements',
        unnest(['station_id', 'country_code', 'measurement_date', 'element', 'measurement_value', 'unit']),
        'not_null', NULL::VARCHAR[]
    UNION ALL SELECT 'stations',
        unnest(['station_id', 'country_code', 'country_name', 'continent', 'latitude', 'longitude']),
        'not_null', NULL
    UNION ALL SELECT 'fact',
        unnest(['station_id', 'country_code', 'measurement_date', 'element', 'measurement_value', 'unit',
        'country_name', 'continent']), 'not_null', NULL
    UNION ALL SELECT 'stations', 'station_id', 'unique', NULL
    UNION ALL SELECT unnest(['measurements', 'fact']), 'element', 'accepted_values',
        ['TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD']
    UNION ALL SELECT 'measurements', 'unit', 'accepted_values', ['celsius', 'mm']
    UNION ALL SELECT 'stations', 'continent', 'accepted_values', (SELECT list(continent) FROM $kept_countries)
),
results AS (
    SELECT model, column_name, test, if(test = 'accepted_values', 'warn', 'error') AS severity,
        coalesce(sum(CASE
            WHEN value IS NULL THEN if(test = 'not_null', row_count, 0)
            WHEN test = 'unique' THEN (row_count > 1)::INT
            WHEN test = 'accepted_values' THEN (NOT list_contains(accepted, value))::INT END), 0)::BIGINT AS failures
    FROM declared LEFT JOIN counted USING (model, column_name) GROUP BY model, column_name, test
)
SELECT *, if(failures = 0, 'pass', severity) AS status FROM results
