WITH complete AS (SELECT * FROM $station_months WHERE tmax_days >= 20),
normals AS (
    SELECT station_id, measurement_month, avg(mean_tmax) AS normal_tmax FROM complete
    WHERE measurement_year BETWEEN 2020 AND 2024 GROUP BY ALL HAVING count(*) >= 3
)
SELECT station_id, measurement_year, measurement_month, mean_tmax, normal_tmax, mean_tmax - normal_tmax AS anomaly
FROM complete JOIN normals USING (station_id, measurement_month)
