-- Every delivered row with its real date, if it has one, and whether it is flagged.
WITH raw_observations AS (SELECT * FROM observation_updates)
SELECT *, received_at::DATE AS delivery_date FROM $dated_observations
