WITH years AS (
    SELECT element, measurement_year, avg(measurement_value) AS mean_value, count(*) AS reading_count,
        count(DISTINCT station_id) AS station_count
    FROM $build_fact_table WHERE element IN ('TMAX', 'TMIN') AND measurement_year BETWEEN 2020 AND 2024 GROUP BY ALL
)
SELECT this.element, this.measurement_year, this.mean_value, this.mean_value - earlier.mean_value AS mean_change,
    this.reading_count, this.station_count
FROM years AS this
LEFT JOIN years AS earlier ON earlier.element = this.element AND earlier.measurement_year = this.measurement_year - 1
