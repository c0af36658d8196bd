-- Every entry of every current load, repeats included.
SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
FROM (
    SELECT * FROM usable_rows
    QUALIFY _ingested_at = max(_ingested_at) OVER (PARTITION BY feed, series_id, season, if(feed = 'schedule', 0, round))
)
