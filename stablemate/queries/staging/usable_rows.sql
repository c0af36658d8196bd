-- The distinct raw rows of all feeds that hold a well-formed, non-empty list of objects.
SELECT * EXCLUDE (raw_data)
FROM (
    SELECT DISTINCT *, (CASE WHEN json_valid(raw_data) THEN raw_data END) -> '$[*]' AS entries
    FROM (
        SELECT 'qualifying' AS feed, * FROM raw_qualifying
        UNION ALL SELECT 'results', * FROM raw_results
        UNION ALL SELECT 'sprint_results', * FROM raw_sprint_results
        UNION ALL SELECT 'driver_standings', * FROM raw_driver_standings
        UNION ALL SELECT 'laps', * FROM raw_laps
        UNION ALL SELECT 'pit_stops', * FROM raw_pit_stops
        UNION ALL SELECT 'schedule', * FROM raw_schedule
    )
)
WHERE list_distinct([json_type(entry) FOR entry IN entries]) = ['OBJECT']
