"""Explicit schemas for the source tables and their JSON payloads. Schema inference is never used.

Every JSON leaf field is declared as a string, because feeds send numbers both quoted and unquoted.
"""

# Feed names, in the load order for a race weekend.
FEEDS = (
    "qualifying",
    "results",
    "sprint_results",
    "driver_standings",
    "laps",
    "pit_stops",
    "schedule",
)
RACE_FEEDS = tuple(feed for feed in FEEDS if feed != "schedule")

# Sentinel round number for the schedule, which applies to a whole season.
SCHEDULE_ROUND = 0


def raw_table_name(feed: str) -> str:
    """Return the name of the raw table for a feed."""
    return f"raw_{feed}"


RAW_FEED_SCHEMA = "series_id BIGINT, season INT, round INT, raw_data STRING, _ingested_at TIMESTAMP_NTZ, _source_file STRING"

TABLE_SCHEMAS = {
    **{raw_table_name(feed): RAW_FEED_SCHEMA for feed in FEEDS},
    "api_responses": (
        "series_id BIGINT, feed STRING, season INT, round INT, fetched_at TIMESTAMP_NTZ, page_offset INT, "
        "attempt INT, http_status INT, body STRING, landed_at TIMESTAMP_NTZ"
    ),
    "status_mapping": "status STRING, category STRING",
    "raw_season_narratives": (
        "series_id BIGINT, season INT, constructor_id STRING, driver_1_code STRING, driver_2_code STRING, "
        "narrative_text STRING, model_id STRING, prompt_hash STRING, generated_at TIMESTAMP_NTZ"
    ),
    "raw_sessions": (
        "session_key BIGINT, series_id BIGINT, season INT, session_name STRING, date_start STRING, circuit_id STRING"
    ),
    "raw_session_records": (
        "session_key BIGINT, record_type STRING, driver_number BIGINT, record_number INT, raw_data STRING, "
        "_ingested_at TIMESTAMP_NTZ"
    ),
}


def _struct_type(*string_fields: str, **nested_fields: str) -> str:
    fields = {**dict.fromkeys(string_fields, "STRING"), **nested_fields}
    return (
        "STRUCT<"
        + ", ".join(f"{name}: {dtype}" for name, dtype in fields.items())
        + ">"
    )


def _array_type(element_type: str) -> str:
    return f"ARRAY<{element_type}>"


DRIVER = _struct_type("driverId", "code", "givenName", "familyName")
CONSTRUCTOR = _struct_type("constructorId", "name")
CIRCUIT = _struct_type(
    "circuitId", "circuitName", Location=_struct_type("locality", "country")
)

QUALIFYING_ENTRY = _struct_type(
    "position", "Q1", "Q2", "Q3", Driver=DRIVER, Constructor=CONSTRUCTOR
)
RESULT_ENTRY = _struct_type(
    "grid",
    "position",
    "points",
    "status",
    "laps",
    Driver=DRIVER,
    Constructor=CONSTRUCTOR,
)
CAR_ENTRY = _struct_type(
    "number", Driver=_struct_type("driverId"), Constructor=_struct_type("constructorId")
)
STANDINGS_ENTRY = _struct_type(
    "position", "points", "wins", Driver=DRIVER, Constructors=_array_type(CONSTRUCTOR)
)
LAP_ENTRY = _struct_type("lap_number", "driver_id", "position", "time")
PIT_STOP_ENTRY = _struct_type("driverId", "stop", "lap", "time", "duration")
SCHEDULE_ENTRY = _struct_type(
    "round", "raceName", "date", Circuit=CIRCUIT, Sprint=_struct_type("date")
)

# Partial schemas that match the entries of several feeds.
OPAQUE_ENTRY = _struct_type()
CLASSIFICATION_ENTRY = _struct_type(
    "position",
    "points",
    Driver=DRIVER,
    Constructor=CONSTRUCTOR,
    Constructors=_array_type(CONSTRUCTOR),
)
IDENTIFIED_ENTRY = _struct_type(
    "driver_id", "driverId", Driver=_struct_type("driverId")
)

# API response schema. Array elements declared as strings stay raw JSON, so the raw tables preserve unknown fields.
JSON_STRING_ARRAY = _array_type("STRING")
ENVELOPE = _struct_type(
    MRData=_struct_type(
        "total",
        RaceTable=_struct_type(Races=JSON_STRING_ARRAY),
        StandingsTable=_struct_type(StandingsLists=JSON_STRING_ARRAY),
    )
)

# The field that holds each feed's entries, within the first element of the response's outer array.
ENTRY_LISTS = {
    "qualifying": "QualifyingResults",
    "results": "Results",
    "sprint_results": "SprintResults",
    "driver_standings": "DriverStandings",
    "pit_stops": "PitStops",
}
LAP_PAGE = _struct_type(
    Laps=_array_type(
        _struct_type(
            "number", Timings=_array_type(_struct_type("driverId", "position", "time"))
        )
    )
)

# Lap and stint records from the second timing source.
SESSION_FIELDS = _struct_type(
    "date_start", "is_pit_out_lap", "lap_duration", "compound", "lap_start", "lap_end"
)
