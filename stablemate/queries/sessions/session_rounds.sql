SELECT session_key, series_id, season, date_start,
    CAST(row_number() OVER (PARTITION BY series_id, season ORDER BY date_start, session_key) AS INTEGER) AS derived_round
FROM (SELECT DISTINCT * FROM raw_sessions WHERE session_name = 'Race')
