-- Teammates' race and sprint results, told apart by feed.
WITH cars AS (
    SELECT feed, series_id, season, round, constructor_id, constructor_name,
        driver_id AS _id, driver_code AS _code, driver_name AS _name, grid_position AS _grid, finish_position AS _finish,
        points AS _points, status AS _status, coalesce(category, 'finished') AS _dnf_category, laps_completed AS _laps
    FROM classified_entries
    LEFT JOIN status_mapping USING (status)
)
SELECT feed, series_id, season, round, constructor_id, constructor_name, COLUMNS('^driver_'), round_label, locality,
    CASE sign(coalesce(nullif(driver_1_finish - driver_2_finish, 0), driver_2_laps - driver_1_laps))
        WHEN -1 THEN driver_1_code WHEN 1 THEN driver_2_code ELSE 'TIE'
    END AS winner_code,
    driver_1_finish - driver_1_grid AS driver_1_places_gained,
    driver_2_finish - driver_2_grid AS driver_2_places_gained
FROM (SELECT COLUMNS('^[^_]'), COLUMNS('^_(.*)') AS 'driver_1_\1' FROM cars)
JOIN (SELECT feed, series_id, season, round, constructor_id, COLUMNS('^_(.*)') AS 'driver_2_\1' FROM cars)
    USING (feed, series_id, season, round, constructor_id)
LEFT JOIN dim_races USING (series_id, season, round)
WHERE driver_1_id < driver_2_id
