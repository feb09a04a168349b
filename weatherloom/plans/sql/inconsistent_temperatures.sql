WITH days AS $station_days, temperatures AS $daily_temperatures,
adjacent AS (SELECT station_id, element, value,
    unnest([measurement_date - 1, measurement_date + 1]) AS measurement_date FROM temperatures),
broken AS (
    SELECT station_id, measurement_date, 'min_above_max' AS rule FROM days WHERE tmin > tmax
    UNION ALL
    SELECT station_id, measurement_date, lower(element) || '_spike'
    FROM temperatures AS own JOIN adjacent USING (station_id, element, measurement_date)
    WHERE round(abs(own.value - adjacent.value), 1) > 10
    GROUP BY station_id, measurement_date, element, own.value > adjacent.value HAVING count(*) = 2
)
SELECT broken.*, tmax, tmin FROM broken JOIN days USING (station_id, measurement_date)
