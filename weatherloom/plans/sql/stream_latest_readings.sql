SELECT station_id, element, measurement_date, measurement_value,
    if(element IN ('TMAX', 'TMIN'), 'celsius', 'mm') AS unit, update_id
FROM $clean_updates WHERE measurement_date <= delivery_date
QUALIFY row_number() OVER (PARTITION BY station_id, element ORDER BY measurement_date DESC, received_at DESC,
    update_id DESC) = 1
