SELECT station_id,
    (year(measurement_date) - if(latitude >= 0 AND month(measurement_date) < 7, 1, 0))::INT AS season_year,
    sum(snow) AS total_snow, max(snwd) AS max_depth, (count(*) FILTER (snwd > 0))::INT AS cover_days,
    min(measurement_date) FILTER (snwd > 0) AS first_cover, max(measurement_date) FILTER (snwd > 0) AS last_cover
FROM $station_days JOIN $station_positions USING (station_id) GROUP BY ALL HAVING bool_or(snow > 0 OR snwd > 0)
