WITH raw_observations AS $ingest_yearly_files, raw_stations AS $ingest_station_list
SELECT * FROM $build_dashboard_summary
