SELECT delivery_date, count(*) AS total_rows, count(*) FILTER (data_value IS NULL) AS missing_values,
    count(*) FILTER (data_value = -9999) AS sentinel_values, count(*) FILTER (flagged) AS q_flagged_rows,
    count(*) FILTER (measurement_date IS NULL) AS bad_date_rows,
    count(*) FILTER (delivery_date - measurement_date > 7) AS late_rows
FROM $dated_updates GROUP BY ALL
