SELECT series_id, as_of, season, max(round) AS round, arg_max(race_date, round) AS race_date
FROM (
    SELECT *, unnest(generate_series(make_date(season, 1, 1), make_date(season, 12, 31), INTERVAL 1 DAY))::DATE AS as_of
    FROM stg_schedule
    WHERE round IS NOT NULL
)
WHERE dayname(as_of) IN ('Sunday', 'Monday') AND race_date - 2 <= as_of
GROUP BY ALL
