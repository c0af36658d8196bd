SELECT series_id, season, constructor_id, driver_1_code, driver_2_code,
    CAST(row_number() OVER (
        PARTITION BY series_id, season, constructor_id, driver_1_code, driver_2_code ORDER BY round DESC, driver_code, driver_id
    ) AS INTEGER) AS place,
    round, driver_code, cumulative_points
FROM points_filtered
QUALIFY place <= 2
