SELECT file_year, element, count(*) AS row_count, count(DISTINCT station_id) AS station_count,
    avg(data_value) AS mean_value
FROM (
    SELECT * FROM raw_observations ANTI JOIN observation_lines USING (file_year)
    UNION ALL BY NAME SELECT * FROM $ingest_yearly_files
) GROUP BY ALL
