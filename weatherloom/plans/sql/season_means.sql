SELECT continent,
    CASE WHEN measurement_month IN (12, 1, 2) THEN if(latitude >= 0, 'winter', 'summer')
         WHEN measurement_month IN (3, 4, 5) THEN if(latitude >= 0, 'spring', 'autumn')
         WHEN measurement_month IN (6, 7, 8) THEN if(latitude >= 0, 'summer', 'winter')
         ELSE if(latitude >= 0, 'autumn', 'spring') END AS season,
    element, count(*) AS reading_count, avg(measurement_value) AS mean_value,
    stddev_samp(measurement_value) AS stddev_value
FROM $build_fact_table WHERE element IN ('TMAX', 'TMIN') AND measurement_date IS NOT NULL GROUP BY ALL
