-- The newest delivery of each feed and race that can be loaded.
SELECT series_id, feed, season, round, max(fetched_at) AS fetched_at, arg_max(entries, fetched_at) AS entries
FROM delivery_outcomes
WHERE outcome = 'ok'
GROUP BY ALL
