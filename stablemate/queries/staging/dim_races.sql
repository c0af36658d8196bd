SELECT series_id, season, round, race_name, locality, country, circuit_name, race_date,
    printf('R%s %s', left(printf('%02d', round), 2), locality) AS round_label
FROM stg_schedule
