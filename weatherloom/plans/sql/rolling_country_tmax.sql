WITH days AS (
    SELECT country_name, measurement_date, sum(measurement_value) AS total, count(*) AS readings
    FROM $build_fact_table WHERE element = 'TMAX' AND measurement_date IS NOT NULL GROUP BY ALL
)
SELECT this.country_name, this.measurement_date, this.total / this.readings AS day_mean,
    sum(recent.total) / sum(recent.readings) AS rolling_mean, count(*)::INT AS window_days
FROM days AS this JOIN days AS recent ON recent.country_name = this.country_name
    AND recent.measurement_date BETWEEN this.measurement_date - 29 AND this.measurement_date
GROUP BY ALL
