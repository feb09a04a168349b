WITH measurements AS $rebuild_measurements,
offences(source, test, column_name, value) AS (
    SELECT 'measurements', 'not_null', 'measurement_date', NULL::VARCHAR FROM measurements
        WHERE measurement_date IS NULL
    UNION ALL SELECT 'measurements', 'not_null', 'element', NULL FROM measurements WHERE element IS NULL
    UNION ALL SELECT 'measurements', 'not_null', 'data_value', NULL FROM measurements WHERE data_value IS NULL
    UNION ALL SELECT 'measurements', 'accepted_values', 'element', element FROM measurements
        WHERE element NOT IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD')
    UNION ALL SELECT 'stations', 'not_null', 'latitude', NULL FROM raw_stations WHERE latitude IS NULL
    UNION ALL SELECT 'stations', 'not_null', 'longitude', NULL FROM raw_stations WHERE longitude IS NULL
    UNION ALL SELECT 'stations', 'not_null', 'elevation_m', NULL FROM raw_stations WHERE elevation_m IS NULL
    UNION ALL SELECT 'stations', 'unique', 'station_id', station_id FROM raw_stations
        QUALIFY count(*) OVER (PARTITION BY station_id) > 1
)
SELECT *, count(*) AS row_count FROM offences GROUP BY ALL
