WITH retirements AS (
    SELECT r.*, category, (
        SELECT arg_max(position, lap_number) FROM stg_laps l
        WHERE l.series_id = r.series_id AND l.season = r.season AND l.round = r.round AND l.driver_id = r.driver_id
    ) AS running_position
    FROM stg_results r
    JOIN status_mapping USING (status)
    WHERE category != 'finished' AND driver_id IS NOT NULL
), projected AS (
    SELECT *, coalesce((
        SELECT max(points) FROM stg_results o
        WHERE o.series_id = r.series_id AND o.season = r.season AND o.round = r.round
            AND o.finish_position = r.running_position
    ), 0) AS projected_points
    FROM retirements r
)
SELECT series_id, season, round, driver_id, constructor_id, category AS dnf_category, running_position, projected_points,
    greatest(projected_points - coalesce(points, 0), 0) AS points_lost,
    sum(points_lost) OVER (PARTITION BY series_id, season, driver_id ORDER BY round) AS season_points_lost
FROM projected
