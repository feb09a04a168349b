-- The usable delivered rows that staging would keep, in standard units.
SELECT *, CASE WHEN element IN ('SNOW', 'SNWD') THEN data_value ELSE data_value / 10 END AS measurement_value
FROM $usable_updates
WHERE NOT flagged AND data_value != -9999 AND element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD')
