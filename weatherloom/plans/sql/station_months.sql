SELECT station_id, year(measurement_date)::INT AS measurement_year, month(measurement_date)::INT AS measurement_month,
    count(tmax)::INT AS tmax_days, count(tmin)::INT AS tmin_days, count(prcp)::INT AS prcp_days,
    avg(tmax) AS mean_tmax, avg(tmin) AS mean_tmin, max(tmax) AS highest_tmax, min(tmin) AS lowest_tmin,
    round(sum(prcp), 1) AS total_prcp
FROM $station_days GROUP BY ALL
