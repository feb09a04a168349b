WITH days AS $station_days,
broken AS (
    SELECT station_id, measurement_date, 'negative_amount' AS rule FROM days WHERE prcp < 0 OR snow < 0 OR snwd < 0
    UNION ALL SELECT station_id, measurement_date, 'warm_snowfall' FROM days WHERE snow > 0 AND tmin >= 7
    UNION ALL SELECT station_id, measurement_date, 'dry_snowfall' FROM days WHERE snow >= 100 AND prcp = 0
    UNION ALL SELECT today.station_id, today.measurement_date, 'depth_jump'
    FROM days AS today JOIN days AS yesterday
        ON yesterday.station_id = today.station_id AND yesterday.measurement_date = today.measurement_date - 1
    WHERE today.snwd - yesterday.snwd > today.snow + yesterday.snow + 25
)
SELECT broken.*, prcp, snow, snwd, tmin FROM broken JOIN days USING (station_id, measurement_date)
