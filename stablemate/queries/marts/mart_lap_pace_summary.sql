WITH figures AS (
    SELECT series_id, season, round, round_label, locality, driver_id, driver_code, constructor_id, constructor_name,
        count(*) AS n, sum(ms) AS total, sum(ms::HUGEINT * ms) AS squares, min(ms) AS low, max(ms) AS high,
        [round(q)::BIGINT FOR q IN quantile_cont(ms::DOUBLE, [0.25, 0.5, 0.75])] AS quartiles
    FROM (SELECT *, round(1000 * lap_time_s)::BIGINT AS ms FROM mart_lap_pace)
    GROUP BY series_id, season, round, round_label, locality, driver_id, driver_code, constructor_id, constructor_name
)
SELECT * EXCLUDE (n, total, squares, low, high, quartiles),
    n AS lap_count,
    round(total / n) / 1000 AS avg_lap_s,
    quartiles[2] / 1000 AS median_lap_s,
    round(sqrt((n * squares - total * total) / nullif(n * (n - 1), 0))) / 1000 AS stddev_lap_s,
    quartiles[1] / 1000 AS p25_lap_s,
    quartiles[3] / 1000 AS p75_lap_s,
    low / 1000 AS fastest_lap_s,
    high / 1000 AS slowest_lap_s,
    (quartiles[3] - quartiles[1]) / 1000 AS iqr_s,
    CASE WHEN quartiles[2] > 0
        THEN round(greatest(3000 * quartiles[2] - 50000 * (quartiles[3] - quartiles[1]), 0) / (3 * quartiles[2])) / 10
    END AS consistency_score
FROM figures
