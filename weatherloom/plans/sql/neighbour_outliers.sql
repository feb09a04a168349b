WITH days AS (SELECT station_id, measurement_date, tmax FROM $station_days WHERE tmax IS NOT NULL),
long_running AS (SELECT station_id AS neighbour_id FROM days GROUP BY ALL HAVING count(*) >= 365),
links AS (
    SELECT * FROM $station_distances SEMI JOIN long_running USING (neighbour_id) WHERE distance_m <= 100000
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbour_id) <= 5
)
SELECT own.station_id, own.measurement_date, own.tmax, median(theirs.tmax) AS neighbour_median,
    count(*)::INT AS neighbour_count
FROM days AS own JOIN links USING (station_id)
JOIN days AS theirs ON theirs.station_id = neighbour_id AND theirs.measurement_date = own.measurement_date
GROUP BY ALL HAVING count(*) >= 2 AND round(abs(own.tmax - median(theirs.tmax)), 2) > 8
