-- The nulls in each column that must have none, per series.
WITH checked AS (
    SELECT 'stg_qualifying' AS model, series_id, COLUMNS('^(season|round|driver_id)$') IS NULL FROM stg_qualifying
    UNION ALL BY NAME SELECT 'stg_results' AS model, series_id, COLUMNS('^driver_id$') IS NULL FROM stg_results
    UNION ALL BY NAME SELECT 'stg_sprint_results' AS model, series_id, COLUMNS('^(season|round|driver_id)$') IS NULL
        FROM stg_sprint_results
    UNION ALL BY NAME SELECT 'stg_driver_standings' AS model, series_id, COLUMNS('^driver_id$') IS NULL
        FROM stg_driver_standings
    UNION ALL BY NAME SELECT 'stg_laps' AS model, series_id, COLUMNS('^(lap_number|driver_id)$') IS NULL FROM stg_laps
    UNION ALL BY NAME SELECT 'dim_drivers' AS model, series_id, COLUMNS('^driver_id$') IS NULL FROM dim_drivers
    UNION ALL BY NAME SELECT 'dim_constructors' AS model, series_id, COLUMNS('^constructor_id$') IS NULL
        FROM dim_constructors
    UNION ALL BY NAME SELECT 'dim_dnf_status' AS model, COLUMNS('^status$') IS NULL FROM status_mapping
    UNION ALL BY NAME SELECT 'mart_qualifying_h2h' AS model, series_id, COLUMNS('^(season|constructor_id)$') IS NULL
        FROM mart_qualifying_h2h
    UNION ALL BY NAME SELECT 'mart_race_h2h' AS model, series_id, COLUMNS('^season$') IS NULL FROM mart_race_h2h
    UNION ALL BY NAME SELECT 'mart_sprint_h2h' AS model, series_id, COLUMNS('^(season|constructor_id)$') IS NULL
        FROM mart_sprint_h2h
    UNION ALL BY NAME SELECT 'mart_pit_stop_h2h' AS model, series_id, COLUMNS('^(season|constructor_id)$') IS NULL
        FROM mart_pit_stop_h2h
    UNION ALL BY NAME SELECT 'mart_points_trajectory' AS model, series_id, COLUMNS('^driver_id$') IS NULL
        FROM mart_points_trajectory
    UNION ALL BY NAME SELECT 'mart_lap_pace' AS model, series_id, COLUMNS('^(season|driver_id)$') IS NULL
        FROM mart_lap_pace
    UNION ALL BY NAME SELECT 'mart_lap_pace_summary' AS model, series_id, COLUMNS('^(season|driver_id)$') IS NULL
        FROM mart_lap_pace_summary
    UNION ALL BY NAME SELECT 'mart_season_summary' AS model, series_id, COLUMNS('^(season|constructor_id)$') IS NULL
        FROM mart_season_summary
    UNION ALL BY NAME SELECT 'mart_season_narrative' AS model, series_id,
        COLUMNS('^(season|constructor_id|driver_._code)$') IS NULL
        FROM mart_season_narrative
)
SELECT model, column_name, series_id, count(*) AS failures
FROM checked
UNPIVOT (is_missing FOR column_name IN (
    season, round, lap_number, driver_id, constructor_id, driver_1_code, driver_2_code, status))
WHERE is_missing
GROUP BY ALL
