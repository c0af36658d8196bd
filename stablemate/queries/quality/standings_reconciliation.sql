SELECT *, round(official_points - race_points - sprint_points, 3) AS difference, coalesce(difference = 0, false) AS agrees
FROM (
    SELECT s.series_id, s.season, s.round, s.driver_id, cumulative_points AS official_points,
        coalesce(sum(points) FILTER (feed = 'results'), 0) AS race_points,
        coalesce(sum(points) FILTER (feed = 'sprint_results'), 0) AS sprint_points
    FROM stg_driver_standings s
    LEFT JOIN classified_entries e
        ON e.series_id = s.series_id AND e.season = s.season AND e.driver_id = s.driver_id AND e.round <= s.round
    WHERE s.driver_id IS NOT NULL
    GROUP BY ALL
)
