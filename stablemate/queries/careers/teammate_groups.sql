WITH RECURSIVE links AS (
    SELECT driver_1_id AS driver_id, driver_2_id AS teammate FROM mart_race_h2h
    UNION SELECT driver_2_id, driver_1_id FROM mart_race_h2h
), reach AS (
    SELECT DISTINCT driver_id, driver_id AS origin FROM stg_results WHERE driver_id IS NOT NULL
    UNION SELECT teammate, origin FROM reach JOIN links USING (driver_id) WHERE origin < teammate
)
SELECT driver_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size,
    count(DISTINCT teammate) AS teammates
FROM reach
LEFT JOIN links USING (driver_id)
GROUP BY driver_id
