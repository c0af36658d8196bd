-- The pairings that reports offer.
SELECT DISTINCT series_id, season, constructor_id, driver_1_code, driver_2_code FROM coded_races
