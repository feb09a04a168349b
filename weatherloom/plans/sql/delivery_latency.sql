WITH lags AS (
    SELECT country_code, (min(delivery_date) - measurement_date)::INT AS lag
    FROM $usable_updates GROUP BY country_code, station_id, measurement_date, element
)
SELECT country_code, count(*) AS key_count,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
    list(lag ORDER BY lag)[(count(*) * 95 + 99) // 100] AS p95_lag,
    max(lag) AS max_lag, count(*) FILTER (lag > 7) AS late_keys, count(*) FILTER (lag < 0) AS future_keys
FROM lags GROUP BY ALL
