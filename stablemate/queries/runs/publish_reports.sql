SELECT *, count(*) AS row_count
FROM (
    SELECT 'mart_lap_pace', series_id, season FROM mart_lap_pace
    UNION ALL SELECT 'mart_qualifying_h2h', series_id, season FROM mart_qualifying_h2h
    UNION ALL SELECT 'mart_race_h2h', series_id, season FROM mart_race_h2h
    UNION ALL SELECT 'mart_sprint_h2h', series_id, season FROM mart_sprint_h2h
    UNION ALL SELECT 'mart_pit_stop_h2h', series_id, season FROM mart_pit_stop_h2h
    UNION ALL SELECT 'mart_points_trajectory', series_id, season FROM mart_points_trajectory
    UNION ALL SELECT 'mart_lap_pace_summary', series_id, season FROM mart_lap_pace_summary
    UNION ALL SELECT 'mart_season_summary', series_id, season FROM mart_season_summary
    UNION ALL SELECT 'mart_season_narrative', series_id, season FROM mart_season_narrative
    UNION ALL SELECT 'lap_pace_filtered', series_id, season FROM lap_pace_filtered
    UNION ALL SELECT 'race_time_gap', series_id, season FROM race_time_gap
    UNION ALL SELECT 'selector_options', series_id, season FROM selector_options
    UNION ALL SELECT 'narrative_card', series_id, season FROM narrative_card
    UNION ALL SELECT 'pairing_rounds', series_id, season FROM pairing_rounds
    UNION ALL SELECT 'quali_stats', series_id, season FROM quali_stats
    UNION ALL SELECT 'quali_delta', series_id, season FROM quali_delta
    UNION ALL SELECT 'race_stats', series_id, season FROM race_stats
    UNION ALL SELECT 'sprint_stats', series_id, season FROM sprint_stats
    UNION ALL SELECT 'sprint_points_by_round', series_id, season FROM sprint_points_by_round
    UNION ALL SELECT 'wins_by_driver', series_id, season FROM wins_by_driver
    UNION ALL SELECT 'points_filtered', series_id, season FROM points_filtered
    UNION ALL SELECT 'race_points_swing', series_id, season FROM race_points_swing
    UNION ALL SELECT 'race_position_gap', series_id, season FROM race_position_gap
    UNION ALL SELECT 'race_h2h_cumulative', series_id, season FROM race_h2h_cumulative
    UNION ALL SELECT 'places_gained_cumulative', series_id, season FROM places_gained_cumulative
    UNION ALL SELECT 'places_gained_stats', series_id, season FROM places_gained_stats
    UNION ALL SELECT 'pit_stats', series_id, season FROM pit_stats
    UNION ALL SELECT 'pit_stops_by_driver', series_id, season FROM pit_stops_by_driver
    UNION ALL SELECT 'reliability_stats', series_id, season FROM reliability_stats
    UNION ALL SELECT 'dnf_by_category', series_id, season FROM dnf_by_category
    UNION ALL SELECT 'dnf_log', series_id, season FROM dnf_log
    UNION ALL SELECT 'pace_by_round', series_id, season FROM pace_by_round
    UNION ALL SELECT 'pace_consistency_stats', series_id, season FROM pace_consistency_stats
) served(dataset, series_id, season)
GROUP BY ALL
