WITH fields AS (
    SELECT list_transform([line[1:11], line[13:20], line[22:30], line[32:37], line[42:71]],
                          lambda text: trim(text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS field
    FROM station_lines WHERE length(line) >= 11
)
SELECT field[1] AS station_id, left(field[1], 2) AS country_code,
    try_cast(nullif(lower(field[2]), 'nan') AS DOUBLE) AS latitude,
    try_cast(nullif(lower(field[3]), 'nan') AS DOUBLE) AS longitude,
    try_cast(nullif(lower(field[4]), 'nan') AS DOUBLE) AS elevation_m,
    field[5] AS station_name
FROM fields
WHERE list_bool_and(list_transform(field[2:4],
    lambda text: regexp_full_match(text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN]')))
