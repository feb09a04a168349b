-- Each station day's TMAX and TMIN as rows of their own, with a score that is higher the more extreme they are.
SELECT *, if(element = 'TMAX', value, -value) AS score FROM (
    SELECT station_id, measurement_date, unnest(['TMAX', 'TMIN']) AS element, unnest([tmax, tmin]) AS value
        FROM $station_days
) WHERE value IS NOT NULL
