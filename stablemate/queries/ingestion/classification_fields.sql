-- The unwrapped classifications, less the entries' own text, whose layout is free.
SELECT * EXCLUDE (entry),
    entry ->> '$.Driver.driverId' AS driver_id,
    entry ->> if(feed = 'driver_standings', '$.Constructors[0].constructorId', '$.Constructor.constructorId')
        AS constructor_id,
    TRY_CAST(regexp_extract(entry ->> 'position', '^-?\d{1,9}$') AS INTEGER) AS position,
    TRY_CAST(regexp_extract(entry ->> 'points', '^-?\d{1,9}(\.\d+)?$') AS DOUBLE) AS points
FROM delivered_entries
WHERE feed IN ('qualifying', 'results', 'sprint_results', 'driver_standings')
