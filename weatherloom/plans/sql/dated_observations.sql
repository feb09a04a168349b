-- Every lake row with its real date, if it has one, and whether it is flagged.
SELECT *,
    CASE WHEN regexp_full_match(date, '[0-9]{8}') AND date >= '0001'
         THEN try_cast(date[1:4] || '-' || date[5:6] || '-' || date[7:8] AS DATE) END AS measurement_date,
    coalesce(regexp_matches(q_flag, '[^ \t\r\n\f\v]'), false) AS flagged,
    left(station_id, 2) AS country_code
FROM raw_observations
