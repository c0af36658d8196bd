"""Transformations for the secondary timing source, which is keyed by session and car rather than round and driver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, col, expr

from stablemate.functions.payloads import unwrap_value, parse_wrapped_json
from stablemate.functions.values import decimal_number, epoch_seconds, whole_number
from stablemate.joins import skew_aware_join
from stablemate.keys import CAR, SEASON_KEY, SESSION_RECORD_KEY
from stablemate.operators.pace import SLOW_LAP_FACTOR
from stablemate.operators.relational import (
    aggregate,
    exact_median,
    latest_per_key,
    add_row_number,
)
from stablemate.sources import schemas
from stablemate.sources.scratch import materialize

IS_RACE = "session_name = 'Race'"
RECORD_TYPES = ("lap", "stint", "pit")
WINDOW_MINUTES = 5

# The median search first narrows to a bucket of 2^24 nanoseconds (about 17 ms).
MEDIAN_BUCKET_BITS = 24

RECORD_VERSION_KEY = [*SESSION_RECORD_KEY, "_ingested_at"]
STINT_COLUMNS = [*CAR, "stint_number", "compound", "lap_start", "lap_end"]
WINDOW_KEY = ["session_key", "window_start"]


def number_race_sessions(sessions: DataFrame) -> DataFrame:
    """Number each season's race sessions by start time, as ``derived_round``."""
    order_by = [asc_nulls_last("date_start"), asc("session_key")]
    return add_row_number(
        sessions.filter(IS_RACE).drop("session_name").distinct(),
        SEASON_KEY,
        order_by,
        "derived_round",
    )


def build_session_bridge(sessions: DataFrame, schedule: DataFrame) -> DataFrame:
    """Map race sessions to official rounds by circuit and date, and flag whether ``derived_round`` agrees."""
    join_key = [*SEASON_KEY, "circuit_id", "day"]
    scheduled_rounds = aggregate(
        schedule.selectExpr("*", "string(race_date) AS day"),
        join_key,
        "min(round) AS round",
    )
    race_sessions = number_race_sessions(sessions).selectExpr(
        "*", "left(date_start, 10) AS day"
    )
    outcome = "CASE WHEN round IS NULL THEN 'unmatched' WHEN round = derived_round THEN 'agrees' ELSE 'differs' END"
    return skew_aware_join(
        race_sessions, scheduled_rounds, join_key, "left"
    ).selectExpr(
        "session_key", *SEASON_KEY, "derived_round", "round", f"{outcome} AS outcome"
    )


def current_records(records: DataFrame) -> DataFrame:
    """Return the latest version of each record, even if its payload is invalid."""
    return latest_per_key(records, SESSION_RECORD_KEY, "_ingested_at")


def get_race_records(records: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the current lap, stint and pit records for race sessions."""
    supported_records = records.filter(col("record_type").isin(*RECORD_TYPES))
    return current_records(
        skew_aware_join(
            supported_records, sessions.filter(IS_RACE), ["session_key"], "left_semi"
        )
    )


def compute_stint_degradation(records: DataFrame) -> DataFrame:
    """Compute tyre degradation for each stint from :func:`get_race_records`, using :func:`fit_degradation_slope`."""
    return fit_degradation_slope(get_clean_stint_laps(records), STINT_COLUMNS)


def get_clean_stint_laps(records: DataFrame) -> DataFrame:
    """Return the clean laps of each stint from :func:`get_race_records`, or one row with a null lap if it has none.

    Pit in-laps, out-laps and laps much slower than the session median are excluded.
    """
    parsed = materialize(_parse_records(records).drop("started", "_ingested_at"))
    laps = parsed.filter("record_type = 'lap' AND nanos IS NOT NULL")
    pit_laps = parsed.filter("record_type = 'pit'")
    racing_laps = laps.filter("NOT leaves_pit").join(
        pit_laps, [*CAR, "record_number"], "left_anti"
    )
    racing_laps = racing_laps.selectExpr(*CAR, "record_number AS lap", "nanos")

    stints = (
        parsed.filter("record_type = 'stint'")
        .withColumnRenamed("record_number", "stint_number")
        .selectExpr(*STINT_COLUMNS)
    )
    medians = exact_median(laps, ["session_key"], "nanos", "median", MEDIAN_BUCKET_BITS)
    stints = skew_aware_join(stints, medians, ["session_key"], "left")

    same_car = " AND ".join(f"stints.{column} = laps.{column}" for column in CAR)
    is_clean_lap = f"{same_car} AND lap BETWEEN lap_start AND lap_end AND nanos <= {SLOW_LAP_FACTOR} * median"
    return (
        stints.alias("stints")
        .join(racing_laps.hint("merge").alias("laps"), expr(is_clean_lap), "left")
        .selectExpr(
            *(f"stints.{name}" for name in STINT_COLUMNS),
            "lap",
            "bigint(lap) - lap_start + 1 AS stint_lap",
            "nanos",
        )
    )


def fit_degradation_slope(laps: DataFrame, stint_key: Sequence[str]) -> DataFrame:
    """Compute the mean and least-squares slope of lap time over each stint's clean laps.

    Sums use exact decimal arithmetic, so a stint with no trend has a slope of exactly zero.
    """
    return aggregate(
        laps.selectExpr(
            *stint_key,
            "CAST(stint_lap - 1 AS DECIMAL(10)) AS x",
            "CAST(nanos AS DECIMAL(19)) AS y",
        ),
        stint_key,
        "count(y) AS clean_laps",
        "double(sum(y)) / (1E9 * nullif(count(y), 0)) AS mean_lap_s",
        "double(count(y) * sum(x * y) - sum(x) * sum(y)) / (1E9 * nullif(count(y) * sum(x * x) - sum(x) * sum(x), 0))"
        " AS seconds_per_lap",
    )


def assign_lap_windows(records: DataFrame) -> DataFrame:
    """Return each lap's duration and the five-minute UTC tumbling window it started in, each null if unparseable."""
    epoch_minutes = f"floor(started / {60 * WINDOW_MINUTES}) * {WINDOW_MINUTES}"
    window_start = f"timestampadd(MINUTE, {epoch_minutes}, TIMESTAMP_NTZ '1970-01-01 00:00:00') AS window_start"
    return _parse_records(records.filter("record_type = 'lap'")).selectExpr(
        *RECORD_VERSION_KEY, "nanos", window_start
    )


def compute_windowed_pace(laps: DataFrame) -> DataFrame:
    """Aggregate lap counts, car counts and lap times per session and window.

    Expects the current version of each lap from :func:`assign_lap_windows`.
    """
    return aggregate(
        laps.filter("nanos IS NOT NULL AND window_start IS NOT NULL"),
        WINDOW_KEY,
        "count(*) AS laps",
        "count(DISTINCT driver_number) AS cars",
        "min(nanos) / 1E9 AS fastest_lap_s",
        "double(sum(CAST(nanos AS DECIMAL(19)))) / (1E9 * count(*)) AS mean_lap_s",
    )


def _parse_records(records: DataFrame) -> DataFrame:
    """Parse lap and stint fields, with durations in integer nanoseconds. Malformed records yield no parsed values.

    Calling ``inline`` on a single-element array blocks predicate pushdown, which would repeat the JSON parsing.
    """
    fields = (
        f"{epoch_seconds('record.date_start')} AS started",
        f"bigint(rint({decimal_number('record.lap_duration')} * 1E9)) AS nanos",
        "record.is_pit_out_lap <=> 'true' AS leaves_pit",
        "record.compound AS compound",
        *(
            f"{whole_number(f'record.{bound}')} AS {bound}"
            for bound in ("lap_start", "lap_end")
        ),
    )
    return (
        records.selectExpr(
            *RECORD_VERSION_KEY,
            f"{parse_wrapped_json('raw_data', schemas.SESSION_FIELDS)} AS parsed",
        )
        .selectExpr(*RECORD_VERSION_KEY, f"{unwrap_value('parsed')} AS record")
        .selectExpr(*RECORD_VERSION_KEY, f"inline(array(struct({', '.join(fields)})))")
    )
