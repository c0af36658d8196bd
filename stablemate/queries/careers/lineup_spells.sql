-- Within a spell, a race's place among the team's races and among the line-up's races rise together.
WITH lineups AS (
    SELECT series_id, season, constructor_id, round, list(driver_id ORDER BY driver_id) AS driver_ids
    FROM stg_results
    WHERE driver_id IS NOT NULL AND constructor_id IS NOT NULL
    GROUP BY ALL
), spells AS (
    SELECT series_id, season, constructor_id, driver_ids, island,
        min(round) AS first_round, max(round) AS last_round, count(*) AS rounds
    FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, season, constructor_id ORDER BY round)
            - row_number() OVER (PARTITION BY series_id, season, constructor_id, driver_ids ORDER BY round) AS island
        FROM lineups
    )
    GROUP BY ALL
)
SELECT series_id, season, constructor_id, spell, first_round, last_round, rounds, driver_ids,
    [id FOR id IN driver_ids IF NOT list_contains(previous, id)] AS joined_ids,
    [id FOR id IN previous IF NOT list_contains(driver_ids, id)] AS departed_ids
FROM (
    SELECT *, CAST(row_number() OVER team AS INTEGER) AS spell, coalesce(lag(driver_ids) OVER team, driver_ids) AS previous
    FROM spells
    WINDOW team AS (PARTITION BY series_id, season, constructor_id ORDER BY first_round)
)
