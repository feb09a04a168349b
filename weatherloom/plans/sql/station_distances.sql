-- Every two stations less than a degree of latitude apart, with their haversine distance in whole metres.
WITH positions AS $station_positions
SELECT here.station_id, there.station_id AS neighbour_id,
    round(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(there.latitude - here.latitude) / 2), 2)
        + cos(radians(here.latitude)) * cos(radians(there.latitude))
        * pow(sin(radians(there.longitude - here.longitude) / 2), 2)))))::INT AS distance_m
FROM positions AS here JOIN positions AS there
    ON there.latitude BETWEEN here.latitude - 1 AND here.latitude + 1 AND there.station_id != here.station_id
