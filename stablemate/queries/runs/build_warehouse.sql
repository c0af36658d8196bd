SELECT model, layer, row_count, count(failures)::INTEGER AS checks, count(nullif(failures, 0))::INTEGER AS failed_checks
FROM (
    SELECT 'stg_qualifying', 'staging', count(*) FROM stg_qualifying
    UNION ALL SELECT 'stg_results', 'staging', count(*) FROM stg_results
    UNION ALL SELECT 'stg_sprint_results', 'staging', count(*) FROM stg_sprint_results
    UNION ALL SELECT 'stg_driver_standings', 'staging', count(*) FROM stg_driver_standings
    UNION ALL SELECT 'stg_laps', 'staging', count(*) FROM stg_laps
    UNION ALL SELECT 'stg_pit_stops', 'staging', count(*) FROM stg_pit_stops
    UNION ALL SELECT 'stg_schedule', 'staging', count(*) FROM stg_schedule
    UNION ALL SELECT 'dim_drivers', 'dimension', count(*) FROM dim_drivers
    UNION ALL SELECT 'dim_constructors', 'dimension', count(*) FROM dim_constructors
    UNION ALL SELECT 'dim_races', 'dimension', count(*) FROM dim_races
    UNION ALL SELECT 'dim_dnf_status', 'dimension', count(*) FROM status_mapping
    UNION ALL SELECT 'mart_lap_pace', 'mart', count(*) FROM mart_lap_pace
    UNION ALL SELECT 'mart_qualifying_h2h', 'mart', count(*) FROM mart_qualifying_h2h
    UNION ALL SELECT 'mart_race_h2h', 'mart', count(*) FROM mart_race_h2h
    UNION ALL SELECT 'mart_sprint_h2h', 'mart', count(*) FROM mart_sprint_h2h
    UNION ALL SELECT 'mart_pit_stop_h2h', 'mart', count(*) FROM mart_pit_stop_h2h
    UNION ALL SELECT 'mart_points_trajectory', 'mart', count(*) FROM mart_points_trajectory
    UNION ALL SELECT 'mart_lap_pace_summary', 'mart', count(*) FROM mart_lap_pace_summary
    UNION ALL SELECT 'mart_season_summary', 'mart', count(*) FROM mart_season_summary
    UNION ALL SELECT 'mart_season_narrative', 'mart', count(*) FROM mart_season_narrative
) built(model, layer, row_count)
NATURAL LEFT JOIN (SELECT * FROM check_not_null UNION ALL SELECT * FROM check_unique)
GROUP BY ALL
