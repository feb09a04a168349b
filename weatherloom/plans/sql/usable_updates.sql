-- The delivered rows of kept countries that say which day and element they are for.
SELECT * FROM $dated_updates SEMI JOIN $kept_countries USING (country_code)
WHERE measurement_date IS NOT NULL AND element IS NOT NULL
