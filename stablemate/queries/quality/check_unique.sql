SELECT model, column_name, coalesce(sum(failures), 0)::BIGINT AS failures, count(series_id) AS failing_series
FROM (VALUES ('dim_drivers', 'driver_id'), ('dim_constructors', 'constructor_id'), ('dim_dnf_status', 'status'))
    declared(model, column_name)
NATURAL LEFT JOIN (SELECT * FROM check_failures_by_series WHERE rule = 'unique')
GROUP BY ALL
