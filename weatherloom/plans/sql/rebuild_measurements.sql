SELECT country_code, station_id, measurement_date, element, data_value, m_flag, q_flag, s_flag, obs_time
FROM $dated_observations SEMI JOIN $kept_countries USING (country_code)
WHERE date IS NULL OR measurement_date IS NOT NULL
