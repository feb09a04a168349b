SELECT station_id, country_code,
    if(station_id IN (SELECT station_id FROM raw_stations), 'filtered_out', 'not_listed') AS reason,
    count(*) AS lost_rows, min(measurement_date) AS first_date, max(measurement_date) AS last_date
FROM $stage_measurements ANTI JOIN $stage_stations USING (station_id) GROUP BY station_id, country_code
