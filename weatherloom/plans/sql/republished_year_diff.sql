WITH published AS $ingest_yearly_files,
both_sides AS (
    SELECT *, false AS is_new FROM raw_observations SEMI JOIN published USING (file_year)
    UNION ALL BY NAME SELECT *, true AS is_new FROM published SEMI JOIN raw_observations USING (file_year)
),
variants AS (
    SELECT *, concat(data_value, '|', CASE WHEN regexp_matches(q_flag, '[^ \t\r\n\f\v]') THEN q_flag END) AS variant
    FROM both_sides WHERE station_id IS NOT NULL AND date IS NOT NULL AND element IS NOT NULL
)
SELECT file_year, station_id, date, element,
    CASE WHEN bool_and(is_new) THEN 'added' WHEN NOT bool_or(is_new) THEN 'removed' ELSE 'changed' END AS change_type,
    count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
FROM variants GROUP BY file_year, station_id, date, element
HAVING list_sort(list(DISTINCT variant) FILTER (is_new)) IS DISTINCT
    FROM list_sort(list(DISTINCT variant) FILTER (NOT is_new))
