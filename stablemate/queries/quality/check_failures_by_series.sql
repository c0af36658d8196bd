SELECT model, column_name, 'not_null' AS rule, series_id, failures FROM null_counts
UNION ALL
SELECT model, column_name, 'unique', series_id, count(*)
FROM (
    SELECT * FROM (
        SELECT 'dim_drivers' AS model, 'driver_id' AS column_name, series_id, driver_id AS id FROM dim_drivers
        UNION ALL SELECT 'dim_constructors', 'constructor_id', series_id, constructor_id FROM dim_constructors
        UNION ALL SELECT 'dim_dnf_status', 'status', NULL, status FROM status_mapping
    )
    GROUP BY ALL
    HAVING count(id) > 1
)
GROUP BY ALL
