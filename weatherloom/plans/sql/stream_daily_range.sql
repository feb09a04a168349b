SELECT station_id, measurement_date, tmax, tmin, round(tmax - tmin, 1) AS temperature_range, completed_on FROM (
    SELECT station_id, measurement_date,
        max(measurement_value) FILTER (element = 'TMAX') AS tmax,
        min(measurement_value) FILTER (element = 'TMIN') AS tmin,
        greatest(min(delivery_date) FILTER (element = 'TMAX'), min(delivery_date) FILTER (element = 'TMIN'))
            AS completed_on
    FROM $clean_updates GROUP BY ALL
) WHERE tmax IS NOT NULL AND tmin IS NOT NULL
