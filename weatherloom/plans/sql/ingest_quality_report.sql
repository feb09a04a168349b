WITH counts AS (
    SELECT file_year, count(*) AS total_rows,
        count(*) FILTER (data_value IS NULL) AS missing_values,
        count(*) FILTER (data_value = -9999) AS sentinel_values,
        count(*) FILTER (flagged) AS q_flagged_rows,
        count(*) FILTER (regexp_full_match(coalesce(s_flag, ''), '[ \t\r\n\f\v]*')) AS blank_source_rows
    FROM $dated_observations GROUP BY ALL
)
SELECT file_year, total_rows, missing_values, round_even(10000 * missing_values / total_rows, 0) / 100 AS missing_pct,
    sentinel_values, q_flagged_rows, round_even(10000 * q_flagged_rows / total_rows, 0) / 100 AS q_flagged_pct,
    blank_source_rows
FROM counts
