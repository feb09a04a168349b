-- Each listed station's one position.
SELECT station_id, latitude, longitude FROM $stage_stations
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY latitude, longitude) = 1
