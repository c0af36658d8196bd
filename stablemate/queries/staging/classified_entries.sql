-- Race and sprint results, told apart by feed.
SELECT feed, series_id, season, round,
    entry ->> '$.Driver.driverId' AS driver_id,
    entry ->> '$.Driver.code' AS driver_code,
    (entry ->> '$.Driver.givenName') || ' ' || (entry ->> '$.Driver.familyName') AS driver_name,
    entry ->> '$.Constructor.constructorId' AS constructor_id,
    entry ->> '$.Constructor.name' AS constructor_name,
    TRY_CAST(regexp_extract(entry ->> 'grid', '^-?\d{1,9}$') AS INTEGER) AS grid_position,
    TRY_CAST(regexp_extract(entry ->> 'position', '^-?\d{1,9}$') AS INTEGER) AS finish_position,
    TRY_CAST(regexp_extract(entry ->> 'points', '^-?\d{1,9}(\.\d+)?$') AS DOUBLE) AS points,
    entry ->> 'status' AS status,
    TRY_CAST(regexp_extract(entry ->> 'laps', '^-?\d{1,9}$') AS INTEGER) AS laps_completed,
    _ingested_at
FROM current_entries
WHERE feed IN ('results', 'sprint_results')
QUALIFY row_number() OVER (PARTITION BY feed, series_id, season, round, driver_id ORDER BY _source_file, place) = 1
