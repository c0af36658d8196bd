SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, round,
    lap_number, driver_id, driver_code, lap_time_s, position, laps.round_label
FROM rounds_available
JOIN mart_lap_pace laps USING (series_id, season, constructor_id, round)
WHERE driver_code IN (driver_1_code, driver_2_code)
