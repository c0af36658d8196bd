-- Each paired driver's means of the per-race pace figures.
SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, driver_code,
    round(avg(round(10 * consistency_score))) / 10 AS avg_consistency,
    round(avg(round(1000 * median_lap_s))) / 1000 AS avg_median_lap,
    round(avg(round(1000 * stddev_lap_s))) / 1000 AS avg_stddev
FROM pace_by_round
GROUP BY ALL
