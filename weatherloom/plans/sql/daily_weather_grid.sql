WITH days AS $station_days,
distances AS (
    SELECT station_id, cell_lat::INT AS cell_lat, cell_lon::INT AS cell_lon,
        round(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(cell_lat + 0.5 - latitude) / 2), 2)
            + cos(radians(latitude)) * cos(radians(cell_lat + 0.5))
            * pow(sin(radians(cell_lon + 0.5 - longitude) / 2), 2))))) AS distance_m
    FROM (SELECT *, unnest(range(-180, 180)) AS cell_lon FROM $station_positions SEMI JOIN days USING (station_id))
    JOIN range(-90, 90) AS grid(cell_lat) ON abs(cell_lat + 0.5 - latitude) < 1
),
readings AS (
    SELECT station_id, measurement_date,
        unnest(['TMAX', 'TMIN', 'PRCP']) AS element, unnest([tmax, tmin, prcp]) AS value
    FROM days
)
SELECT cell_lat, cell_lon, measurement_date, element, count(*) AS station_count,
    sum(value / greatest(distance_m, 1000) ** 2) / sum(1 / greatest(distance_m, 1000) ** 2) AS value_estimate
FROM readings JOIN distances USING (station_id) WHERE distance_m <= 100000 AND value IS NOT NULL GROUP BY ALL
