WITH stored AS (
    SELECT station_id, measurement_date, element,
        list_distinct(list(if(flagged, NULL, nullif(data_value, -9999)))) AS old_values
    FROM $dated_observations GROUP BY ALL
),
delivered AS (SELECT *, list_distinct([if(flagged, NULL, nullif(data_value, -9999))]) AS new_values
    FROM $latest_updates)
SELECT country_code, element,
    CASE WHEN old_values IS NULL THEN 'added' WHEN old_values = new_values THEN 'unchanged'
         WHEN len(new_values) = 0 THEN 'withdrawn' WHEN len(old_values) = 0 THEN 'restored'
         ELSE 'corrected' END AS outcome,
    count(*) AS key_count
FROM delivered LEFT JOIN stored USING (station_id, measurement_date, element) GROUP BY ALL
