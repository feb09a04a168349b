SELECT country_code, station_id, measurement_date, element,
    CASE WHEN element IN ('SNOW', 'SNWD') THEN data_value ELSE data_value / 10 END AS measurement_value,
    CASE WHEN element IN ('TMAX', 'TMIN') THEN 'celsius' ELSE 'mm' END AS unit,
    year(measurement_date)::INT AS measurement_year,
    month(measurement_date)::INT AS measurement_month
FROM $rebuild_measurements
WHERE regexp_full_match(coalesce(q_flag, ''), '[ \t\r\n\f\v]*')
    AND element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD')
    AND data_value != -9999
