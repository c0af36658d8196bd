"""Head-to-head teammate comparisons for qualifying, races, sprints and pit stops.

Teammates are paired per race, so a mid-season driver change creates a new pairing.
"""

from pyspark.sql import DataFrame

from stablemate.functions.exact import exact_difference
from stablemate.functions.sides import render_for_both_sides, winner
from stablemate.keys import DRIVER_RACE_KEY
from stablemate.operators.dimensions import with_dnf_category, with_race_labels
from stablemate.operators.teammates import pair_teammates

# Stops at or above this duration are treated as repairs or red flags and excluded.
LONG_STOP_SECONDS = 120

# The head-to-head winner is decided by finishing position, falling back to laps completed.
RACE_WIN_CONDITIONS = (
    "driver_{n}_finish < driver_{other}_finish",
    "driver_{n}_laps > driver_{other}_laps",
)


def qualifying(entries: DataFrame, races: DataFrame) -> DataFrame:
    """Compare best qualifying times. A missing time counts as a tie; ``both_set_time`` distinguishes real ties."""
    pairs = pair_teammates(entries, time_ms="best_time_ms", pos="position")
    return with_race_labels(pairs, races).selectExpr(
        "*",
        "driver_1_time_ms - driver_2_time_ms AS gap_ms",
        winner("driver_{n}_time_ms < driver_{other}_time_ms")
        + " AS faster_driver_code",
        "driver_1_time_ms IS NOT NULL AND driver_2_time_ms IS NOT NULL AS both_set_time",
    )


def results(
    entries: DataFrame, statuses: DataFrame, races: DataFrame, winner_column: str
) -> DataFrame:
    """Compare race or sprint results. Places gained are computed as finish minus grid, so a gain is negative."""
    pairs = pair_teammates(
        with_dnf_category(entries, statuses),
        grid="grid_position",
        finish="finish_position",
        points="points",
        status="status",
        dnf_category="dnf_category",
        laps="laps_completed",
    )
    return with_race_labels(pairs, races).selectExpr(
        "*",
        f"{winner(*RACE_WIN_CONDITIONS)} AS {winner_column}",
        *render_for_both_sides(
            "driver_", places_gained="driver_{n}_finish - driver_{n}_grid"
        ),
    )


def race_outcomes(entries: DataFrame) -> DataFrame:
    """Compute the points and winner as in :func:`results`, without the calendar and status lookups."""
    pairs = pair_teammates(
        entries, finish="finish_position", points="points", laps="laps_completed"
    )
    return pairs.selectExpr("*", f"{winner(*RACE_WIN_CONDITIONS)} AS race_winner_code")


def pit_stops(
    stops: DataFrame,
    results: DataFrame,
    races: DataFrame,
    long_stop_seconds: float = LONG_STOP_SECONDS,
) -> DataFrame:
    """Compare teammates' pit stops by stop number. Stops have no team column, so it is joined from the results."""
    starters = results.selectExpr(
        *DRIVER_RACE_KEY,
        "driver_code",
        "driver_name",
        "constructor_id",
        "constructor_name",
    )
    pairs = pair_teammates(
        stops.filter(f"pit_duration_s < {long_stop_seconds}").join(
            starters, DRIVER_RACE_KEY
        ),
        same=["stop_number"],
        stop_number="stop_number",
        lap="lap_number",
        pit_duration_s="pit_duration_s",
    )
    return with_race_labels(pairs, races).selectExpr(
        "*",
        exact_difference("driver_1_pit_duration_s", "driver_2_pit_duration_s")
        + " AS pit_duration_diff_s",
        winner("driver_{n}_lap < driver_{other}_lap", draw="SAME")
        + " AS pitted_first_code",
        winner("driver_{n}_pit_duration_s < driver_{other}_pit_duration_s")
        + " AS faster_pit_code",
    )
