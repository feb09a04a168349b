WITH loaded AS $rebuild_measurements,
lake AS (
    SELECT * FROM raw_observations
    UNION ALL BY NAME SELECT * FROM $ingest_yearly_files ANTI JOIN raw_observations USING (file_year)
        WHERE file_year = 2019
),
batch AS (WITH raw_observations AS (SELECT * FROM lake) SELECT * FROM $rebuild_measurements),
appended AS (
    SELECT batch.* FROM batch
    ANTI JOIN loaded ON loaded.station_id = batch.station_id AND loaded.measurement_date = batch.measurement_date
        AND loaded.element IS NOT DISTINCT FROM batch.element
    WHERE year(batch.measurement_date) = 2019
)
SELECT country_code, year(measurement_date)::INT AS measurement_year,
    count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_appended,
    count(DISTINCT station_id) AS station_count
FROM (SELECT *, false AS added FROM loaded UNION ALL SELECT *, true FROM appended) GROUP BY ALL
