SELECT series_id, feed, season, round, fetched_at, pages, bad_pages,
    len([due FOR due IN range(0, total, 100) IF NOT list_contains(offsets, due)]) AS missing_pages,
    entries,
    CASE WHEN bad_pages > 0 OR missing_pages > 0 THEN 'failed' WHEN entries = 0 THEN 'empty' ELSE 'ok' END AS outcome
FROM (
    SELECT series_id, feed, season, round, fetched_at, count(*) AS pages, count(*) FILTER (NOT good) AS bad_pages,
        coalesce(max(total), 0) AS total, list(page_offset) AS offsets, coalesce(sum(len(items)), 0)::BIGINT AS entries
    FROM delivered_pages
    GROUP BY ALL
)
