WITH reloaded AS (
    SELECT series_id, season, round,
        list_reverse_sort(list(DISTINCT _ingested_at))[2] AS old_loaded_at, max(_ingested_at) AS new_loaded_at
    FROM usable_rows
    WHERE feed = 'results'
    GROUP BY ALL
    HAVING old_loaded_at IS NOT NULL
), versions AS (
    SELECT series_id, season, round, old_loaded_at, new_loaded_at, _ingested_at,
        entry ->> '$.Driver.driverId' AS driver_id,
        TRY_CAST(regexp_extract(entry ->> 'position', '^-?\d{1,9}$') AS INTEGER) AS finish,
        TRY_CAST(regexp_extract(entry ->> 'points', '^-?\d{1,9}(\.\d+)?$') AS DOUBLE) AS points,
        entry ->> 'status' AS status
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM usable_rows WHERE feed = 'results')
    NATURAL JOIN reloaded
    WHERE driver_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, season, round, _ingested_at, driver_id ORDER BY _source_file, place) = 1
)
SELECT series_id, season, round, driver_id,
    CASE WHEN o._ingested_at IS NULL THEN 'added' WHEN n._ingested_at IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    o.finish AS old_finish, n.finish AS new_finish, o.points AS old_points, n.points AS new_points,
    o.status AS old_status, n.status AS new_status, old_loaded_at, new_loaded_at
FROM (SELECT * FROM versions WHERE _ingested_at = old_loaded_at) o
FULL JOIN (SELECT * FROM versions WHERE _ingested_at = new_loaded_at) n
    USING (series_id, season, round, driver_id, old_loaded_at, new_loaded_at)
WHERE change_type != 'changed' OR (o.finish, o.points, o.status) IS DISTINCT FROM (n.finish, n.points, n.status)
