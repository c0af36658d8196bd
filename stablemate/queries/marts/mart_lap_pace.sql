SELECT series_id, season, round, lap_number, driver_id, driver_code, constructor_id, constructor_name,
    lap_time_s, position, round_label, locality
FROM stg_laps
JOIN stg_results USING (series_id, season, round, driver_id)
LEFT JOIN dim_races USING (series_id, season, round)
QUALIFY round(1000 * lap_time_s) <= 1.5 * median(round(1000 * lap_time_s)) OVER (PARTITION BY series_id, season, round)
