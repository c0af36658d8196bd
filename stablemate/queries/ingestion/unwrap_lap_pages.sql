SELECT * EXCLUDE (feed, entry),
    TRY_CAST(regexp_extract(entry ->> 'lap_number', '^-?\d{1,9}$') AS INTEGER) AS lap_number,
    entry ->> 'driver_id' AS driver_id,
    TRY_CAST(regexp_extract(entry ->> 'position', '^-?\d{1,9}$') AS INTEGER) AS position,
    entry ->> 'time' AS time_str
FROM delivered_entries
WHERE feed = 'laps'
