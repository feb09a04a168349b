SELECT *, round(tmax - tmin, 1) AS temperature_range FROM (
    SELECT station_id, measurement_date, country_code,
        max(measurement_value) FILTER (element = 'TMAX') AS tmax,
        min(measurement_value) FILTER (element = 'TMIN') AS tmin,
        max(measurement_value) FILTER (element = 'PRCP') AS prcp,
        max(measurement_value) FILTER (element = 'SNOW') AS snow,
        max(measurement_value) FILTER (element = 'SNWD') AS snwd
    FROM $stage_measurements WHERE measurement_date IS NOT NULL GROUP BY ALL
)
