SELECT raced.*, count(*) FILTER (gap_ms < 0) AS d1_quali_wins, count(*) FILTER (gap_ms > 0) AS d2_quali_wins,
    median(gap_ms::DOUBLE) AS median_gap_ms
FROM (
    SELECT driver_1_id, driver_2_id, count(*) AS races,
        count(DISTINCT (series_id, season, constructor_id)) AS team_seasons,
        min(season) AS first_season, max(season) AS last_season,
        count(*) FILTER (behind < 0) AS d1_race_wins, count(*) FILTER (behind > 0) AS d2_race_wins,
        coalesce(sum(driver_1_points), 0) AS d1_points, coalesce(sum(driver_2_points), 0) AS d2_points
    FROM (
        SELECT *, coalesce(nullif(driver_1_finish - driver_2_finish, 0), driver_2_laps - driver_1_laps) AS behind
        FROM mart_race_h2h
    )
    GROUP BY ALL
) raced
NATURAL LEFT JOIN mart_qualifying_h2h
GROUP BY ALL
