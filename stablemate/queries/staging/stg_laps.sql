SELECT series_id, season, round,
    TRY_CAST(regexp_extract(entry ->> 'lap_number', '^-?\d{1,9}$') AS INTEGER) AS lap_number,
    entry ->> 'driver_id' AS driver_id,
    TRY_CAST(regexp_extract(entry ->> 'position', '^-?\d{1,9}$') AS INTEGER) AS position,
    entry ->> 'time' AS time_str,
    (TRY_CAST(t.m AS BIGINT) * 60000 + TRY_CAST(t.s AS BIGINT) * 1000 + TRY_CAST(t.f AS BIGINT)) / 1000 AS lap_time_s,
    _ingested_at
FROM (
    SELECT *, regexp_extract(entry ->> 'time', '^(\d{1,9}):(\d{1,9})(?::\d+)?\.(\d{1,9})$', ['m', 's', 'f']) AS t
    FROM current_entries
    WHERE feed = 'laps'
)
QUALIFY row_number() OVER (PARTITION BY series_id, season, round, lap_number, driver_id ORDER BY _source_file, place) = 1
