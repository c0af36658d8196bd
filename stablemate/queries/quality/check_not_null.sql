WITH declared AS (
    SELECT unnest(models) AS model, column_name
    FROM (VALUES
        ('driver_id', ['stg_qualifying', 'stg_results', 'stg_sprint_results', 'stg_driver_standings', 'stg_laps',
            'dim_drivers', 'mart_points_trajectory', 'mart_lap_pace', 'mart_lap_pace_summary']),
        ('round', ['stg_qualifying', 'stg_sprint_results']),
        ('season', ['stg_qualifying', 'stg_sprint_results', 'mart_qualifying_h2h', 'mart_race_h2h', 'mart_sprint_h2h',
            'mart_pit_stop_h2h', 'mart_lap_pace', 'mart_lap_pace_summary', 'mart_season_summary', 'mart_season_narrative']),
        ('lap_number', ['stg_laps']),
        ('constructor_id', ['dim_constructors', 'mart_qualifying_h2h', 'mart_sprint_h2h', 'mart_pit_stop_h2h',
            'mart_season_summary', 'mart_season_narrative']),
        ('driver_1_code', ['mart_season_narrative']),
        ('driver_2_code', ['mart_season_narrative']),
        ('status', ['dim_dnf_status'])
    ) lists(column_name, models)
)
SELECT model, column_name, coalesce(sum(failures), 0)::BIGINT AS failures, count(series_id) AS failing_series
FROM declared
NATURAL LEFT JOIN null_counts
GROUP BY ALL
