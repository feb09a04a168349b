WITH known AS (
    SELECT station_id, measurement_date, tmax, lead(tmax) OVER station AS next_tmax,
        (lead(measurement_date) OVER station - measurement_date - 1)::INT AS gap_days
    FROM $station_days WHERE tmax IS NOT NULL WINDOW station AS (PARTITION BY station_id ORDER BY measurement_date)
)
SELECT station_id, measurement_date + step AS measurement_date,
    tmax + (next_tmax - tmax) * step / (gap_days + 1) AS tmax_estimate, gap_days
FROM known JOIN (VALUES (1), (2), (3)) AS steps(step) ON step <= gap_days WHERE gap_days <= 3
