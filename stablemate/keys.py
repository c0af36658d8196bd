"""Key columns shared across tables."""

SERIES_KEY = ["series_id"]
SEASON_KEY = [*SERIES_KEY, "season"]
RACE = [*SEASON_KEY, "round"]
DRIVER_RACE_KEY = [*RACE, "driver_id"]
TEAM_SEASON_KEY = [*SEASON_KEY, "constructor_id"]
TEAM_RACE_KEY = [*RACE, "constructor_id"]

# Laps are packed into one row per driver and race, with these columns as parallel arrays.
LAP_ARRAY_COLUMNS = ["lap_number", "lap_time_s", "position"]

# In a teammate pairing, driver 1 always has the smaller id.
DRIVER_CODE_COLUMNS = ["driver_1_code", "driver_2_code"]
DRIVER_ID_COLUMNS = ["driver_1_id", "driver_2_id"]
PAIRING_KEY = [*TEAM_SEASON_KEY, *DRIVER_CODE_COLUMNS]
HEAD_TO_HEAD_KEY = [*PAIRING_KEY, "round", *DRIVER_ID_COLUMNS]

# A delivery is a single fetch of one feed for one race. Deliveries are paginated.
FEED_RACE_KEY = ["series_id", "feed", "season", "round"]
DELIVERY_KEY = [*FEED_RACE_KEY, "fetched_at"]
PAGE_KEY = [*DELIVERY_KEY, "page_offset"]

CAR = ["session_key", "driver_number"]
SESSION_RECORD_KEY = ["session_key", "record_type", "driver_number", "record_number"]
