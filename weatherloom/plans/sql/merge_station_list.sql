WITH listed AS (
    SELECT * REPLACE (nullif(latitude, 'nan'::DOUBLE) AS latitude, nullif(longitude, 'nan'::DOUBLE) AS longitude,
        nullif(elevation_m, 'nan'::DOUBLE) AS elevation_m)
    FROM (SELECT 'old' AS side, * FROM raw_stations UNION ALL BY NAME SELECT 'new' AS side, * FROM $ingest_station_list)
),
chosen AS (
    SELECT side, station_id, struct_pack(latitude, longitude, elevation_m, station_name) AS details FROM listed
    QUALIFY row_number() OVER (PARTITION BY side, station_id
        ORDER BY latitude NULLS LAST, longitude NULLS LAST, elevation_m NULLS LAST, station_name) = 1
),
paired AS (
    SELECT station_id, first(details) FILTER (side = 'old') AS earlier, first(details) FILTER (side = 'new') AS later
    FROM chosen GROUP BY ALL
)
SELECT station_id, left(station_id, 2) AS country_code, unnest(coalesce(later, earlier)),
    CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'retired'
         WHEN earlier IS NOT DISTINCT FROM later THEN 'unchanged' ELSE 'changed' END AS status
FROM paired
