WITH records AS (
    SELECT station_id, element, month(measurement_date) AS calendar_month, arg_max(value, score) AS record_value
    FROM $daily_temperatures GROUP BY ALL HAVING count(*) >= 60
)
SELECT update_id, station_id, measurement_date, element, measurement_value, record_value
FROM (SELECT *, month(measurement_date) AS calendar_month FROM $clean_updates)
JOIN records USING (station_id, element, calendar_month)
WHERE if(element = 'TMAX', measurement_value > record_value, measurement_value < record_value)
