"""Report data quality issues that staging silently ignores: unparseable values, misparsed times and duplicates."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stablemate.functions.values import (
    decimal_number,
    iso_date,
    lap_millis,
    stop_seconds,
    whole_number,
)
from stablemate.keys import RACE, SEASON_KEY, FEED_RACE_KEY
from stablemate.operators.loads import (
    ENTRY_ORDER,
    count_entries,
    current_rows,
    explode_entries,
)
from stablemate.operators.relational import over, add_running_total, union_all
from stablemate.operators.staging import qualifying_millis
from stablemate.sources import schemas

# Values that parse, but probably incorrectly: a leading hours component, or a fraction that is not three digits long.
EXTRA_COLON_PATTERN = r":.*:"
NONSTANDARD_LAP_TIME_PATTERN = rf"{EXTRA_COLON_PATTERN}|\.([0-9]{{1,2}}|[0-9]{{4,}})\z"


class FieldSpec(NamedTuple):
    """A JSON field's name, its staging parser and a regex matching the values it misparses."""

    name: str
    read: Callable[[str], str] = whole_number
    misread: str | None = None


class FeedSpec(NamedTuple):
    """A feed's entry schema, driver id expression, additional key field and typed fields."""

    entry_type: str
    driver_id: str
    numbered_by: str | None
    fields: list[FieldSpec]


_DRIVER = "entry.Driver.driverId"
_POINTS = FieldSpec("points", decimal_number)
_QUALIFYING_TIME_FIELDS = [
    FieldSpec(f"Q{segment}", qualifying_millis, NONSTANDARD_LAP_TIME_PATTERN)
    for segment in (1, 2, 3)
]
_RESULTS_SPEC = FeedSpec(
    schemas.RESULT_ENTRY,
    _DRIVER,
    None,
    [FieldSpec("grid"), FieldSpec("position"), _POINTS, FieldSpec("laps")],
)
_LAP_FIELDS = [
    FieldSpec("lap_number"),
    FieldSpec("position"),
    FieldSpec("time", lap_millis, NONSTANDARD_LAP_TIME_PATTERN),
]
_PIT_STOP_FIELDS = [
    FieldSpec("stop"),
    FieldSpec("lap"),
    FieldSpec("duration", stop_seconds, EXTRA_COLON_PATTERN),
]

FEED_SPECS = {
    "qualifying": FeedSpec(
        schemas.QUALIFYING_ENTRY,
        _DRIVER,
        None,
        [FieldSpec("position"), *_QUALIFYING_TIME_FIELDS],
    ),
    "results": _RESULTS_SPEC,
    "sprint_results": _RESULTS_SPEC,
    "driver_standings": FeedSpec(
        schemas.STANDINGS_ENTRY,
        _DRIVER,
        None,
        [FieldSpec("position"), _POINTS, FieldSpec("wins")],
    ),
    "laps": FeedSpec(schemas.LAP_ENTRY, "entry.driver_id", "lap_number", _LAP_FIELDS),
    "pit_stops": FeedSpec(
        schemas.PIT_STOP_ENTRY, "entry.driverId", "stop", _PIT_STOP_FIELDS
    ),
    "schedule": FeedSpec(
        schemas.SCHEDULE_ENTRY,
        "string(NULL)",
        "round",
        [FieldSpec("round"), FieldSpec("date", iso_date)],
    ),
}


def find_feed_issues(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return one row per ``problem`` in the current loads of all feeds. ``read_table`` reads a raw table by name.

    A duplicate entry is reported only as ``repeated``. In other entries, each non-empty value may be flagged as
    ``unreadable`` or ``misread``. Entries are numbered across their load using a running total of per-row counts.
    """
    rows_by_feed = {
        feed: _current_rows(feed, read_table(schemas.raw_table_name(feed)))
        for feed in FEED_SPECS
    }
    file_key = [*FEED_RACE_KEY, "_source_file"]
    counts = count_entries(union_all(rows_by_feed.values())).selectExpr(
        *file_key, "coalesce(entries, 0) AS entries"
    )
    offsets = add_running_total(
        counts, FEED_RACE_KEY, [col("_source_file")], "entries", "through"
    )
    issues = union_all(
        _find_entry_issues(rows_by_feed[feed], spec)
        for feed, spec in FEED_SPECS.items()
    )
    entry_number = "int(through - entries + _place + 1) AS entry_number"
    return issues.join(offsets, file_key).selectExpr(
        "feed", *RACE, entry_number, "field", "driver_id", "problem", "raw_value"
    )


def _current_rows(feed: str, raw: DataFrame) -> DataFrame:
    deduped = current_rows(
        raw, SEASON_KEY if feed == "schedule" else RACE
    ).dropDuplicates([*RACE, "_source_file"])
    round_expr = schemas.SCHEDULE_ROUND if feed == "schedule" else "round"
    return deduped.selectExpr(
        f"'{feed}' AS feed",
        *SEASON_KEY,
        f"{round_expr} AS round",
        "_source_file",
        "raw_data",
    )


def _find_entry_issues(df: DataFrame, spec: FeedSpec) -> DataFrame:
    number_expr = whole_number(f"entry.{spec.numbered_by}") if spec.numbered_by else "0"
    entries = explode_entries(df, spec.entry_type).selectExpr(
        *FEED_RACE_KEY,
        *ENTRY_ORDER,
        f"{spec.driver_id} AS driver_id",
        f"{number_expr} AS number",
        f"filter(array({', '.join(map(_field_issue_expr, spec.fields))}), found -> found.problem IS NOT NULL) AS found",
    )
    is_first = f"row_number() {over([*RACE, 'driver_id', 'number'], ', '.join(ENTRY_ORDER))} = 1"
    duplicate_issue = "array(struct('entry' AS field, 'repeated' AS problem, string(NULL) AS raw_value))"
    return entries.selectExpr("*", f"{is_first} AS is_first").selectExpr(
        *FEED_RACE_KEY,
        *ENTRY_ORDER,
        "driver_id",
        f"inline(if(is_first, found, {duplicate_issue}))",
    )


def _field_issue_expr(field: FieldSpec) -> str:
    raw_value = f"entry.{field.name}"
    is_misparsed = f"{raw_value} RLIKE r'{field.misread}'" if field.misread else "false"
    problem = f"""CASE WHEN coalesce({raw_value}, '') = '' THEN NULL
                       WHEN {field.read(raw_value)} IS NULL THEN 'unreadable'
                       WHEN {is_misparsed} THEN 'misread' END"""
    return f"struct('{field.name}' AS field, {problem} AS problem, {raw_value} AS raw_value)"
