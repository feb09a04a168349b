-- The measurement table after the merge of all deliveries, in the shape of the lake.
SELECT * EXCLUDE (country_code, measurement_date, update_id), strftime(measurement_date, '%Y%m%d') AS date
FROM $merge_corrections
