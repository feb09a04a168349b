SELECT measurement_date, measurement_year, measurement_month, readings.country_code, country_name, continent,
    station_id, station_name, latitude, longitude, elevation_m, element, measurement_value, unit
FROM $stage_measurements AS readings JOIN $stage_stations AS stations USING (station_id)
