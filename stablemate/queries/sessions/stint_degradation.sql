WITH records AS (
    SELECT *, CASE WHEN json_valid(raw_data) THEN raw_data END AS fields FROM session_feeds
), laps AS (
    SELECT session_key, driver_number, record_number, fields ->> 'is_pit_out_lap' AS leaves_pit,
        TRY_CAST(regexp_extract(fields ->> 'lap_duration', '^-?\d{1,9}(\.\d+)?$') AS DECIMAL(24, 10)) AS duration
    FROM records
    WHERE record_type = 'lap'
    QUALIFY duration <= 1.5 * median(duration) OVER (PARTITION BY session_key)
), clean AS (
    SELECT *, record_number::HUGEINT AS x, (duration * 1000000000)::HUGEINT AS y FROM laps
    ANTI JOIN (SELECT * FROM records WHERE record_type = 'pit') USING (session_key, driver_number, record_number)
    WHERE leaves_pit IS DISTINCT FROM 'true'
), stints AS (
    SELECT session_key, driver_number, record_number AS stint_number, fields ->> 'compound' AS compound,
        TRY_CAST(regexp_extract(fields ->> 'lap_start', '^-?\d{1,9}$') AS INTEGER) AS lap_start,
        TRY_CAST(regexp_extract(fields ->> 'lap_end', '^-?\d{1,9}$') AS INTEGER) AS lap_end
    FROM records
    WHERE record_type = 'stint'
)
SELECT s.*, count(y) AS clean_laps, sum(y) / (1e9 * count(y)) AS mean_lap_s,
    (count(y) * sum(x * y) - sum(x) * sum(y)) / (1e9 * nullif(count(y) * sum(x * x) - sum(x) * sum(x), 0))
        AS seconds_per_lap
FROM stints s
LEFT JOIN clean c
    ON c.session_key = s.session_key AND c.driver_number = s.driver_number AND record_number BETWEEN lap_start AND lap_end
GROUP BY ALL
