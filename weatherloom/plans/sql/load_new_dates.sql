WITH loaded AS (SELECT * FROM $rebuild_measurements WHERE element IS NOT NULL),
batch AS (WITH raw_observations AS (SELECT * FROM observation_updates) SELECT * FROM $rebuild_measurements)
SELECT * FROM batch ANTI JOIN loaded USING (measurement_date) WHERE year(measurement_date) = 2025
