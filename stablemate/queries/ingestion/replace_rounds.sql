WITH held AS (
    SELECT series_id, feed, season, round, _ingested_at, sum(len(entries))::BIGINT AS entries
    FROM usable_rows
    GROUP BY series_id, feed, season, round, _ingested_at
    QUALIFY rank() OVER (PARTITION BY series_id, feed, season, round ORDER BY _ingested_at DESC) = 1
)
SELECT series_id, feed, season, round,
    CASE WHEN _ingested_at IS NULL THEN 'inserted' WHEN fetched_at > _ingested_at THEN 'replaced' ELSE 'kept' END AS action,
    greatest(fetched_at, _ingested_at) AS loaded_at,
    if(action = 'kept', held.entries, sound_deliveries.entries) AS entries
FROM held
FULL JOIN sound_deliveries USING (series_id, feed, season, round)
