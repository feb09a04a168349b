WITH delivered AS (
    SELECT *, delivery_date AS valid_from FROM $usable_updates
    QUALIFY row_number() OVER (PARTITION BY station_id, measurement_date, element, delivery_date
        ORDER BY received_at DESC, update_id DESC) = 1
),
versions AS (SELECT * FROM $rebuild_measurements UNION ALL BY NAME SELECT * FROM delivered)
SELECT country_code, station_id, measurement_date, element, data_value, m_flag, q_flag, s_flag, obs_time, update_id,
    valid_from,
    (SELECT min(later.valid_from) FROM delivered AS later
     WHERE later.station_id = versions.station_id AND later.measurement_date = versions.measurement_date
         AND later.element = versions.element AND coalesce(later.valid_from > versions.valid_from, true)) AS valid_to
FROM versions
