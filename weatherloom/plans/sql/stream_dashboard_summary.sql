WITH latest AS (SELECT * EXCLUDE (measurement_date, flagged, country_code) FROM $latest_updates)
SELECT * FROM (WITH raw_observations AS (SELECT * FROM latest) SELECT * FROM $build_dashboard_summary)
