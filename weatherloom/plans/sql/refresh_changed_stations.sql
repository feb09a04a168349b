WITH merged_list AS $merge_station_list,
old_facts AS (SELECT * REPLACE (nullif(elevation_m, 'nan'::DOUBLE) AS elevation_m) FROM $build_fact_table),
new_facts AS (WITH raw_stations AS (SELECT * FROM merged_list) SELECT * FROM $build_fact_table),
changed AS (
    SELECT station_id FROM (FROM old_facts EXCEPT ALL FROM new_facts)
    UNION SELECT station_id FROM (FROM new_facts EXCEPT ALL FROM old_facts)
)
SELECT station_id,
    CASE WHEN old_rows IS NULL THEN 'entered' WHEN new_rows IS NULL THEN 'left' ELSE 'restated' END AS change_type,
    coalesce(old_rows, 0) AS rows_before, coalesce(new_rows, 0) AS rows_after,
    station_name, latitude, longitude, elevation_m
FROM changed
LEFT JOIN (SELECT station_id, count(*) AS old_rows FROM old_facts GROUP BY ALL) USING (station_id)
LEFT JOIN (
    SELECT station_id, station_name, latitude, longitude, elevation_m, count(*) AS new_rows FROM new_facts GROUP BY ALL
) USING (station_id)
