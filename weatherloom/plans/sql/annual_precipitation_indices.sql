WITH days AS (
    SELECT station_id, measurement_date, year(measurement_date)::INT AS measurement_year, prcp
    FROM $station_days WHERE prcp IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN count(*) OVER five = 5 THEN sum(prcp) OVER five END AS five_days,
        measurement_date - (row_number() OVER (PARTITION BY station_id, prcp < 1 ORDER BY measurement_date))::INT
            AS spell
    FROM days
    WINDOW five AS (PARTITION BY station_id, measurement_year ORDER BY measurement_date
        RANGE BETWEEN INTERVAL 4 DAY PRECEDING AND CURRENT ROW)
)
SELECT station_id, measurement_year, count(*)::INT AS day_count, sum(prcp) AS total_prcp,
    count_if(prcp >= 1)::INT AS wet_days,
    max(prcp) AS max_one_day, max(five_days) AS max_five_days, max(dry_days)::INT AS longest_dry_spell
FROM (SELECT *, count_if(prcp < 1) OVER (PARTITION BY station_id, measurement_year, spell) AS dry_days FROM marked)
GROUP BY ALL
