SELECT station_id, measurement_date, element, value AS record_value, best.value AS previous_value,
    best.day AS previous_date
FROM (
    SELECT *, count(*) OVER history AS known,
        min({rank: -score, day: measurement_date, value: value}) OVER history AS best
    FROM $daily_temperatures
    WINDOW history AS (PARTITION BY station_id, element, month(measurement_date) ORDER BY measurement_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) WHERE known >= 60 AND score > -best.rank
