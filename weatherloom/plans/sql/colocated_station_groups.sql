WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM $station_distances WHERE distance_m <= 500),
reached(station_id, member) AS (
    SELECT station_id, station_id FROM $station_positions
    UNION SELECT reached.station_id, neighbour_id FROM reached JOIN links ON links.station_id = member
)
SELECT station_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
