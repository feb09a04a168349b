SELECT (SELECT count(*) FROM station_lines) AS line_count, count(*) AS parsed_count,
    (SELECT count(*) FROM station_lines) - count(*) AS skipped_count,
    count(DISTINCT station_id) AS station_count, count(DISTINCT country_code) AS country_count
FROM $ingest_station_list
