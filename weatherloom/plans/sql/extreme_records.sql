SELECT * FROM (
    SELECT unnest(['continent', 'country']) AS level, unnest([continent, country_name]) AS region,
        element, measurement_value, station_id, station_name, measurement_date
    FROM $build_fact_table WHERE element IN ('TMAX', 'TMIN')
)
QUALIFY row_number() OVER (PARTITION BY level, region, element
    ORDER BY if(element = 'TMAX', -measurement_value, measurement_value), measurement_date NULLS LAST, station_id,
        station_name) = 1
