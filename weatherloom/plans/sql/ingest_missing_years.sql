WITH targets AS (SELECT 'stations' AS target UNION ALL SELECT range::VARCHAR FROM range(2019, 2026)),
sizes AS (
    SELECT 'held' AS kind, file_year::VARCHAR AS target FROM raw_observations
    UNION ALL SELECT 'held', 'stations' FROM raw_stations
    UNION ALL SELECT 'lines', file_year::VARCHAR FROM observation_lines
    UNION ALL SELECT 'lines', 'stations' FROM station_lines
    UNION ALL SELECT 'parsed', file_year::VARCHAR FROM $ingest_yearly_files
    UNION ALL SELECT 'parsed', 'stations' FROM $ingest_station_list
)
SELECT target,
    CASE WHEN bool_or(kind = 'held') THEN 'skipped' WHEN bool_or(kind = 'lines') THEN 'landed'
        ELSE 'missing' END AS action,
    coalesce(nullif(count(*) FILTER (kind = 'held'), 0), count(*) FILTER (kind = 'parsed')) AS row_count
FROM targets LEFT JOIN sizes USING (target) GROUP BY target
