WITH loaded AS $rebuild_measurements,
lake AS (
    SELECT * FROM raw_observations
    WHERE file_year != 2025 OR NOT EXISTS (SELECT * FROM observation_lines WHERE file_year = 2025)
    UNION ALL BY NAME SELECT * FROM $ingest_yearly_files WHERE file_year = 2025
),
batch AS (WITH raw_observations AS (SELECT * FROM lake) SELECT * FROM $rebuild_measurements)
SELECT batch.* FROM batch
ANTI JOIN loaded ON loaded.station_id = batch.station_id AND loaded.measurement_date = batch.measurement_date
    AND loaded.element IS NOT DISTINCT FROM batch.element
WHERE year(batch.measurement_date) = 2025
