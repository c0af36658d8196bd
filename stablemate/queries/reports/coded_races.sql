-- The races of teammates who both have a code.
SELECT * FROM mart_race_h2h WHERE driver_1_code IS NOT NULL AND driver_2_code IS NOT NULL
