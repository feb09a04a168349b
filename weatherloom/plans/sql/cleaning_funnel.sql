WITH judged AS (
    SELECT file_year, listings,
        CASE WHEN country_name IS NULL THEN 'other_country'
             WHEN date IS NOT NULL AND measurement_date IS NULL THEN 'malformed_date'
             WHEN flagged THEN 'flagged'
             WHEN coalesce(element, '') NOT IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD') THEN 'other_element'
             WHEN data_value IS NULL THEN 'null_value'
             WHEN data_value = -9999 THEN 'sentinel'
             WHEN listings IS NULL THEN 'no_station'
             ELSE 'kept' END AS fate
    FROM $dated_observations
    LEFT JOIN $kept_countries USING (country_code)
    LEFT JOIN (SELECT station_id, count(*) AS listings FROM $stage_stations GROUP BY ALL) USING (station_id)
)
SELECT file_year, fate, count(*) AS row_count, sum(if(fate = 'kept', listings, 0))::BIGINT AS fact_rows
FROM judged GROUP BY ALL
