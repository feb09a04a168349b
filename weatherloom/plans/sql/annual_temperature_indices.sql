SELECT station_id, year(measurement_date)::INT AS measurement_year, count(*)::INT AS day_count,
    count_if(tmin < 0)::INT AS frost_days, count_if(tmax < 0)::INT AS ice_days,
    count_if(tmax > 25)::INT AS summer_days, count_if(tmin > 20)::INT AS tropical_nights,
    sum(greatest(18 - (tmax + tmin) / 2, 0)) AS heating_degree_days,
    sum(greatest((tmax + tmin) / 2 - 18, 0)) AS cooling_degree_days
FROM $station_days WHERE tmax IS NOT NULL AND tmin IS NOT NULL GROUP BY ALL
