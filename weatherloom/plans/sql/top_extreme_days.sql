SELECT country_code, element,
    (row_number() OVER (PARTITION BY country_code, element
        ORDER BY if(element = 'TMIN', measurement_value, -measurement_value), measurement_date,
            station_id))::INT AS place,
    station_id, measurement_date, measurement_value
FROM (
    SELECT *, unnest(['TMAX', 'TMIN', 'PRCP', 'SNOW']) AS element, unnest([tmax, tmin, prcp, snow]) AS measurement_value
    FROM $station_days SEMI JOIN $stage_stations USING (station_id)
) WHERE measurement_value IS NOT NULL QUALIFY place <= 10
