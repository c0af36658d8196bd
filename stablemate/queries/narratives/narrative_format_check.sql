SELECT series_id, season, constructor_id, driver_1_code, driver_2_code, model_id,
    len(regexp_extract_all(visible, '[^[:space:]]+'))::INTEGER AS words,
    regexp_matches(visible, '(^|[^A-Za-z0-9])[Yy][Oo][Uu][Rr]?($|[^A-Za-z0-9])') AS second_person,
    contains(html, '```') AS has_fence,
    [heading FOR heading IN ['Qualifying', 'Race Day', 'Key Moment', 'Verdict'] IF NOT contains(html, '>' || heading || '<')]
        AS missing_labels,
    words BETWEEN 1 AND 150 AND len(missing_labels) = 0 AND NOT second_person AND NOT has_fence AS well_formed
FROM (
    SELECT *, coalesce(narrative_text, '') AS html, regexp_replace(html, '<[^>]*>', ' ', 'g') AS visible
    FROM mart_season_narrative
)
