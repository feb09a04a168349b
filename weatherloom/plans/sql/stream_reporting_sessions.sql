WITH arrivals AS (
    SELECT station_id, received_at,
        received_at > lag(received_at) OVER (PARTITION BY station_id ORDER BY received_at) + INTERVAL 72 HOUR
            AS after_silence
    FROM observation_updates WHERE station_id IS NOT NULL
)
SELECT station_id, min(received_at)::DATE AS first_day, max(received_at)::DATE AS last_day, count(*) AS row_count
FROM (SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY station_id ORDER BY received_at) AS session
    FROM arrivals)
GROUP BY station_id, session
