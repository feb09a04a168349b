SELECT file_year, line_no, station_id, date, element, try_cast(data_value AS BIGINT) AS data_value,
    m_flag, q_flag, s_flag, obs_time
FROM $split_lines WHERE rejection IS NULL
