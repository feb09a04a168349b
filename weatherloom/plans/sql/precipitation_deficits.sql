WITH months AS (
    SELECT station_id, total_prcp, unnest(range(3)) + measurement_year * 12 + measurement_month - 1 AS last_month
    FROM $station_months WHERE prcp_days >= 25
),
quarters AS (
    SELECT station_id, (last_month // 12)::INT AS measurement_year, (last_month % 12 + 1)::INT AS measurement_month,
        sum(round(total_prcp * 10)) AS tenths
    FROM months GROUP BY ALL HAVING count(*) = 3
),
normals AS (SELECT station_id, measurement_month, avg(tenths) AS normal FROM quarters GROUP BY ALL HAVING count(*) >= 3)
SELECT station_id, measurement_year, measurement_month, tenths / 10 AS total_prcp, normal / 10 AS normal_prcp,
    tenths / normal AS share_of_normal
FROM quarters JOIN normals USING (station_id, measurement_month) WHERE normal > 0 AND tenths < 0.75 * normal
