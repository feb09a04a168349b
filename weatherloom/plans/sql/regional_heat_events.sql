WITH RECURSIVE cells AS MATERIALIZED (
    SELECT measurement_date AS day, least(floor(latitude), 89)::INT AS lat,
        if(longitude = 180, -180, floor(longitude))::INT AS lon
    FROM $hot_days JOIN $station_positions USING (station_id) GROUP BY ALL HAVING avg(hot::INT) > 0.5
),
numbered AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY day, lat, lon) AS id FROM cells),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM numbered AS a JOIN numbered AS b USING (day)
    WHERE abs(a.lat - b.lat) <= 1 AND abs(a.lon - b.lon) IN (0, 1, 359)
    UNION ALL
    SELECT a.id, b.id FROM numbered AS a JOIN numbered AS b USING (lat, lon) WHERE abs(a.day - b.day) = 1
),
reached(id, origin) AS (
    SELECT id, id FROM numbered
    UNION SELECT other, origin FROM reached JOIN links USING (id) WHERE other > origin
)
SELECT min(day) AS start_date, arg_min(lat, id) AS origin_lat, arg_min(lon, id) AS origin_lon, max(day) AS end_date,
    count(*) AS cell_days, count(DISTINCT (lat, lon)) AS cell_count
FROM numbered JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY id) USING (id) GROUP BY origin
