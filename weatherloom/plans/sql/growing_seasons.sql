WITH days AS (
    SELECT station_id, measurement_date, tmin, if(latitude < 0, 7, 1) AS first_month,
        measurement_date - to_months(first_month - 1) AS local_date
    FROM $station_days JOIN $station_positions USING (station_id) WHERE tmin IS NOT NULL
)
SELECT station_id, year(local_date)::INT AS season_year,
    max(measurement_date) FILTER (tmin < 0 AND month(local_date) <= 6) AS last_spring_frost,
    min(measurement_date) FILTER (tmin < 0 AND month(local_date) > 6) AS first_autumn_frost,
    (coalesce(first_autumn_frost, make_date(season_year + 1, first_month, 1))
        - coalesce(last_spring_frost + 1, make_date(season_year, first_month, 1)))::INT AS frost_free_days
FROM days GROUP BY station_id, season_year, first_month HAVING count(*) >= 300
