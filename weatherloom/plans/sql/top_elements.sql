SELECT file_year, (row_number() OVER (PARTITION BY file_year ORDER BY count(*) DESC, element))::INT AS place, element,
    count(*) AS row_count
FROM raw_observations WHERE element IS NOT NULL GROUP BY file_year, element QUALIFY place <= 5
