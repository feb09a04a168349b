WITH winners AS $latest_updates
SELECT *, NULL::BIGINT AS update_id
FROM $rebuild_measurements ANTI JOIN winners USING (station_id, measurement_date, element)
UNION ALL
SELECT country_code, station_id, measurement_date, element, data_value, m_flag, q_flag, s_flag, obs_time, update_id
FROM winners
