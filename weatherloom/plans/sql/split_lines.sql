-- The data lines of the yearly files as text fields, with the reason if landing rejects them.
WITH fields AS (
    SELECT *, list_transform(string_split(line, ','),
        lambda text: CASE WHEN text NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN') THEN text END) AS field
    FROM observation_lines WHERE line_no != 1 AND regexp_matches(line, '[^ \t\r\n\f\v]')
)
SELECT file_year, line_no, line, len(field) AS field_count,
    field[1] AS station_id, field[2] AS date, field[3] AS element, field[4] AS data_value,
    field[5] AS m_flag, field[6] AS q_flag, field[7] AS s_flag, field[8] AS obs_time,
    CASE WHEN len(field) > 8 THEN 'too_many_fields'
         WHEN NOT regexp_full_match(field[4], '[+-]?[0-9]{1,18}') THEN 'bad_value' END AS rejection
FROM fields
