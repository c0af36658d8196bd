SELECT series_id, season, fetched_at, entry_number,
    TRY_CAST(regexp_extract(entry ->> 'round', '^-?\d{1,9}$') AS INTEGER) AS round,
    entry ->> 'raceName' AS race_name,
    entry ->> '$.Circuit.circuitId' AS circuit_id,
    entry ->> '$.Circuit.Location.locality' AS locality,
    TRY_CAST(regexp_extract(entry ->> 'date', '^\d{4}-\d{2}-\d{2}$') AS DATE) AS race_date,
    TRY_CAST(regexp_extract(entry ->> '$.Sprint.date', '^\d{4}-\d{2}-\d{2}$') AS DATE) AS sprint_date
FROM delivered_entries
WHERE feed = 'schedule' AND delivered_entries.round = 0
