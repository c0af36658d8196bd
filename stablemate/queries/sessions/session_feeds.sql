SELECT * FROM raw_session_records
WHERE record_type IN ('lap', 'stint', 'pit') AND session_key IN (SELECT session_key FROM session_rounds)
QUALIFY row_number() OVER (PARTITION BY session_key, record_type, driver_number, record_number ORDER BY _ingested_at DESC) = 1
