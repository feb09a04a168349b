SELECT station_id, measurement_date + 1 AS gap_start, next_date - 1 AS gap_end,
    (next_date - measurement_date - 1)::INT AS missing_days
FROM (SELECT *, lead(measurement_date) OVER (PARTITION BY station_id ORDER BY measurement_date) AS next_date
    FROM $station_days)
WHERE missing_days >= 7
