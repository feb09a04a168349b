WITH merged AS (
    SELECT * EXCLUDE (country_code, measurement_date), strftime(measurement_date, '%Y%m%d') AS date
    FROM $merge_corrections SEMI JOIN $usable_updates USING (measurement_date)
)
SELECT * FROM (WITH raw_observations AS (SELECT * FROM merged) SELECT * FROM $build_dashboard_summary)
