SELECT station_id, element, min(measurement_date) AS start_date, max(measurement_date) AS end_date,
    count(*)::INT AS day_count, value AS stuck_value
FROM (
    SELECT *, measurement_date - (row_number() OVER (PARTITION BY station_id, element, value
        ORDER BY measurement_date))::INT AS run
    FROM $daily_temperatures
) GROUP BY station_id, element, value, run HAVING count(*) >= 5
