SELECT *, CASE WHEN round IS NULL THEN 'unmatched' WHEN round = derived_round THEN 'agrees' ELSE 'differs' END AS outcome
FROM (
    SELECT session_key, s.series_id, s.season, derived_round, min(round) AS round
    FROM session_rounds
    JOIN raw_sessions s USING (session_key)
    LEFT JOIN stg_schedule p ON p.series_id = s.series_id AND p.season = s.season AND p.circuit_id = s.circuit_id
        AND strftime(race_date, '%Y-%m-%d') = left(s.date_start, 10)
    GROUP BY ALL
)
