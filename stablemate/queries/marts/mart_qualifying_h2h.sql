SELECT series_id, season, round, constructor_id, one.constructor_name,
    one.driver_id AS driver_1_id, one.driver_code AS driver_1_code, one.driver_name AS driver_1_name,
    one.best_time_ms AS driver_1_time_ms, one.position AS driver_1_pos,
    two.driver_id AS driver_2_id, two.driver_code AS driver_2_code, two.driver_name AS driver_2_name,
    two.best_time_ms AS driver_2_time_ms, two.position AS driver_2_pos,
    round_label, locality,
    one.best_time_ms - two.best_time_ms AS gap_ms,
    CASE sign(gap_ms) WHEN -1 THEN one.driver_code WHEN 1 THEN two.driver_code ELSE 'TIE' END AS faster_driver_code,
    gap_ms IS NOT NULL AS both_set_time
FROM stg_qualifying one
JOIN stg_qualifying two USING (series_id, season, round, constructor_id)
LEFT JOIN dim_races USING (series_id, season, round)
WHERE one.driver_id < two.driver_id
