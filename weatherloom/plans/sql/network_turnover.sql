WITH networks AS (
    SELECT country_code, measurement_year, list(DISTINCT station_id) AS stations
    FROM $stage_measurements WHERE measurement_year IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT country_code, measurement_year, coalesce(stations, []) AS present, coalesce(former, []) AS past,
        measurement_year > (SELECT min(measurement_year) FROM networks) AS comparable
    FROM networks FULL JOIN (
        SELECT country_code, measurement_year + 1 AS measurement_year, stations AS former FROM networks
    ) USING (country_code, measurement_year)
)
SELECT country_code, measurement_year, len(present) AS station_count,
    if(comparable, len(present) - len(list_intersect(present, past)), NULL) AS stations_gained,
    if(comparable, len(past) - len(list_intersect(present, past)), NULL) AS stations_lost
FROM compared WHERE measurement_year <= (SELECT max(measurement_year) FROM networks)
