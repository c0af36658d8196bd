-- As of 2026-09-14.
SELECT series_id, season, round, is_sprint_round IS NOT NULL AS scheduled, race_date,
    [feed FOR feed IN feeds IF list_contains(held, feed)] AS loaded_feeds,
    [feed FOR feed IN feeds IF race_date < DATE '2026-09-14' AND (feed != 'sprint_results' OR is_sprint_round)
        AND NOT list_contains(coalesce(held, []), feed)] AS missing_feeds,
    last_loaded_at
FROM (
    SELECT *, ['qualifying', 'results', 'sprint_results', 'driver_standings', 'laps', 'pit_stops'] AS feeds
    FROM stg_schedule
    NATURAL FULL JOIN (
        SELECT series_id, season, round, list(feed) AS held, max(_ingested_at) AS last_loaded_at
        FROM usable_rows
        WHERE feed != 'schedule'
        GROUP BY ALL
    )
)
WHERE round IS NOT NULL
