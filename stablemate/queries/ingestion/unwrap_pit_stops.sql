SELECT * EXCLUDE (feed, entry),
    entry ->> 'driverId' AS driver_id,
    TRY_CAST(regexp_extract(entry ->> 'stop', '^-?\d{1,9}$') AS INTEGER) AS stop_number,
    TRY_CAST(regexp_extract(entry ->> 'lap', '^-?\d{1,9}$') AS INTEGER) AS lap_number,
    entry ->> 'duration' AS duration_str,
    entry ->> 'time' AS time_of_day
FROM delivered_entries
WHERE feed = 'pit_stops'
