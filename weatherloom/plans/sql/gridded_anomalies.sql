SELECT if(latitude = 90, 85, floor(latitude / 5) * 5)::INT AS cell_lat,
    if(longitude = 180, -180, floor(longitude / 5) * 5)::INT AS cell_lon,
    measurement_year, measurement_month, count(*) AS station_count, avg(anomaly) AS mean_anomaly
FROM $monthly_anomalies JOIN $station_positions USING (station_id) GROUP BY ALL
