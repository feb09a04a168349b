WITH appended AS (
    SELECT * EXCLUDE (country_code, measurement_date), strftime(measurement_date, '%Y%m%d') AS date
    FROM $daily_load ANTI JOIN $usable_updates USING (station_id, measurement_date, element)
),
afterwards AS (SELECT * FROM $merged_observations UNION ALL BY NAME SELECT * FROM appended)
SELECT * FROM (WITH raw_observations AS (SELECT * FROM afterwards) SELECT * FROM $build_dashboard_summary)
