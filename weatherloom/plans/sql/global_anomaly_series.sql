SELECT region, measurement_year, measurement_month, sum(weight * mean_anomaly) / sum(weight) AS anomaly,
    count(*) AS cell_count, sum(station_count)::BIGINT AS station_count
FROM (
    SELECT *, unnest(['world', if(cell_lat >= 0, 'north', 'south')]) AS region, cos(radians(cell_lat + 2.5)) AS weight
    FROM $gridded_anomalies
) GROUP BY ALL
