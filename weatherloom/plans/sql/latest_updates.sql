-- The latest usable delivery of each station, day and element.
SELECT * FROM $usable_updates
QUALIFY row_number() OVER (PARTITION BY station_id, measurement_date, element ORDER BY received_at DESC,
    update_id DESC) = 1
