WITH points AS (
    SELECT station_id, anomaly, measurement_year - 2020 + (measurement_month - 0.5::DOUBLE) / 12 AS years
    FROM $monthly_anomalies WHERE measurement_year BETWEEN 2020 AND 2024
),
lines AS (
    SELECT station_id, count(*)::INT AS month_count, regr_slope(anomaly, years) AS slope_per_year,
        regr_intercept(anomaly, years) AS intercept, regr_sxx(anomaly, years) AS spread
    FROM points GROUP BY ALL HAVING count(*) >= 24
)
SELECT station_id, month_count, slope_per_year,
    sqrt(sum(pow(anomaly - intercept - slope_per_year * years, 2)) / (month_count - 2) / spread) AS standard_error
FROM points JOIN lines USING (station_id) GROUP BY station_id, month_count, slope_per_year, spread
