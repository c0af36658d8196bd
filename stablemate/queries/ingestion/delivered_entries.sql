-- The entries of the newest sound deliveries, numbered across pages.
SELECT series_id, feed, season, round, fetched_at,
    CAST(row_number() OVER (PARTITION BY series_id, feed, season, round ORDER BY page_offset, place) AS INTEGER)
        AS entry_number,
    entry
FROM (
    SELECT *, unnest(items) AS entry, generate_subscripts(items, 1) AS place
    FROM delivered_pages
    NATURAL JOIN sound_deliveries
)
