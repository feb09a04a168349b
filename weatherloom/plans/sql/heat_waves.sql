SELECT station_id, min(measurement_date) AS start_date, max(measurement_date) AS end_date, count(*)::INT AS day_count,
    max(tmax) AS peak_tmax, first(measurement_date ORDER BY tmax DESC, measurement_date) AS peak_date
FROM (
    SELECT *, measurement_date - (row_number() OVER (PARTITION BY station_id ORDER BY measurement_date))::INT AS run
    FROM $hot_days WHERE hot
) GROUP BY station_id, run HAVING count(*) >= 3
