SELECT left(station_id, 2) AS country_code, measurement_year, measurement_month, count(*) AS station_count,
    avg(total_prcp) AS mean_total, median(total_prcp) AS median_total, max(total_prcp) AS max_total
FROM $station_months SEMI JOIN $stage_stations USING (station_id) WHERE prcp_days >= 25 GROUP BY ALL
