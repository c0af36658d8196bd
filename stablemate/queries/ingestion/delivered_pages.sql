-- The last attempt at each page, with its entries; lap timings are given their lap's number.
WITH envelopes AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS answer,
        json_extract(answer, if(feed = 'driver_standings', '$.MRData.StandingsTable.StandingsLists', '$.MRData.RaceTable.Races'))
            AS outer_list
    FROM api_responses
    WHERE feed IN ('qualifying', 'results', 'sprint_results', 'driver_standings', 'laps', 'pit_stops', 'schedule')
    QUALIFY row_number() OVER (PARTITION BY series_id, feed, season, round, fetched_at, page_offset ORDER BY attempt DESC) = 1
)
SELECT series_id, feed, season, round, fetched_at, page_offset,
    coalesce(json_type(outer_list) = 'ARRAY', false) AS good,
    CASE WHEN good THEN TRY_CAST(regexp_extract(answer ->> '$.MRData.total', '^-?\d{1,9}$') AS INTEGER) END AS total,
    CASE feed
        WHEN 'schedule' THEN json_extract(outer_list, '$[*]')
        WHEN 'qualifying' THEN json_extract(outer_list, '$[0].QualifyingResults[*]')
        WHEN 'results' THEN json_extract(outer_list, '$[0].Results[*]')
        WHEN 'sprint_results' THEN json_extract(outer_list, '$[0].SprintResults[*]')
        WHEN 'driver_standings' THEN json_extract(outer_list, '$[0].DriverStandings[*]')
        WHEN 'pit_stops' THEN json_extract(outer_list, '$[0].PitStops[*]')
        ELSE flatten([
            [
                json_object('lap_number', json_extract(lap, 'number'), 'driver_id', json_extract(timing, 'driverId'),
                    'position', json_extract(timing, 'position'), 'time', json_extract(timing, 'time'))
                FOR timing IN json_extract(lap, '$.Timings[*]')
            ]
            FOR lap IN json_extract(outer_list, '$[0].Laps[*]')
        ])
    END AS items
FROM envelopes
