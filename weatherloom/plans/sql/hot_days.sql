-- The days whose station and calendar month have a threshold, and whether they are above it.
WITH days AS (SELECT *, month(measurement_date) AS calendar_month FROM $station_days WHERE tmax IS NOT NULL),
thresholds AS (
    SELECT station_id, calendar_month, list(tmax ORDER BY tmax)[(count(*) * 9 + 9) // 10] AS threshold
    FROM days GROUP BY ALL HAVING count(*) >= 60
)
SELECT station_id, measurement_date, tmax, tmax > threshold AS hot
    FROM days JOIN thresholds USING (station_id, calendar_month)
