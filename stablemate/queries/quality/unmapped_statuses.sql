SELECT *, (
    SELECT min(m.status) FROM status_mapping m
    WHERE translate(trim(m.status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        = translate(trim(seen.status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
) AS near_match
FROM (
    SELECT status, count(*) FILTER (feed = 'results') AS race_entries,
        count(*) FILTER (feed = 'sprint_results') AS sprint_entries, count(DISTINCT series_id) AS series_count
    FROM classified_entries
    WHERE status IS NOT NULL AND status NOT IN (SELECT status FROM status_mapping)
    GROUP BY status
) seen
