SELECT station_id, country_code, country_name, continent, latitude, longitude, elevation_m, station_name
FROM raw_stations JOIN $kept_countries USING (country_code)
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND regexp_matches(station_name, '[^ \t\r\n\f\v]')
