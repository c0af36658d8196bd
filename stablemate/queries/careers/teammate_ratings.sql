WITH RECURSIVE bouts AS (
    SELECT unnest([driver_1_id, driver_2_id]) AS driver_id, unnest([driver_2_id, driver_1_id]) AS opponent,
        (1 + unnest([-sign(gap_ms), sign(gap_ms)])) / 2 AS points
    FROM mart_qualifying_h2h
    WHERE both_set_time
), passes AS (
    SELECT 0 AS pass, driver_id, count(*) AS duels, sum(points) AS score, 1::DOUBLE AS strength FROM bouts GROUP BY ALL
    UNION ALL
    SELECT own.pass + 1, own.driver_id, own.duels, own.score,
        (own.score + 1) / (2 / (own.strength + 1) + sum(1 / (own.strength + rival.strength)))
    FROM passes own
    JOIN bouts USING (driver_id)
    JOIN passes rival ON rival.driver_id = opponent
    WHERE own.pass < 20
    GROUP BY own.pass, own.driver_id, own.duels, own.score, own.strength
)
SELECT * EXCLUDE (pass) FROM passes WHERE pass = 20
