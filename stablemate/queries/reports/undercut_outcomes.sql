WITH stops AS (
    SELECT series_id, season, round, constructor_id, driver_1_stop_number AS stop_number,
        if(driver_1_lap < driver_2_lap, driver_1_id, driver_2_id) AS early_driver_id,
        if(driver_1_lap < driver_2_lap, driver_2_id, driver_1_id) AS late_driver_id,
        least(driver_1_lap, driver_2_lap) AS early_lap, greatest(driver_1_lap, driver_2_lap) AS late_lap
    FROM mart_pit_stop_h2h
    WHERE driver_1_lap != driver_2_lap
), leads AS (
    SELECT stops.*, lap_number, late.position - early.position AS places
    FROM stops
    JOIN (SELECT * RENAME (driver_id AS early_driver_id) FROM stg_laps) early
        USING (series_id, season, round, early_driver_id)
    JOIN (SELECT * RENAME (driver_id AS late_driver_id) FROM stg_laps) late
        USING (series_id, season, round, late_driver_id, lap_number)
)
SELECT *, CASE sign(lead_before) * sign(lead_after)
    WHEN 1 THEN 'held' WHEN -1 THEN if(lead_after > 0, 'undercut', 'overcut') ELSE 'unknown' END AS outcome
FROM (
    SELECT stops.*,
        max(places) FILTER (lap_number = early_lap - 1) AS lead_before,
        max(places) FILTER (lap_number = late_lap + 1) AS lead_after
    FROM stops
    NATURAL LEFT JOIN leads
    GROUP BY ALL
)
