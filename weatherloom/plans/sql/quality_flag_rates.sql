WITH flags AS (
    SELECT country_code, element, count(*) AS row_count,
        trim(coalesce(s_flag, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS source,
        nullif(trim(q_flag, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS flag
    FROM $rebuild_measurements WHERE element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD') GROUP BY ALL
)
SELECT country_code, source, element, sum(row_count)::BIGINT AS row_count,
    sum(if(flag IS NULL, 0, row_count))::BIGINT AS flagged_rows,
    sum(if(flag IS NULL, 0, row_count)) / sum(row_count) AS flagged_share,
    first(flag ORDER BY flags.row_count DESC, flag) FILTER (flag IS NOT NULL) AS top_flag
FROM flags GROUP BY ALL
