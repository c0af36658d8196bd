"""Tyre degradation per driver, from the secondary timing source's stints joined to official results by car number."""

from pyspark.sql import DataFrame

from stablemate.functions.sides import SIDES
from stablemate.joins import skew_aware_join
from stablemate.keys import DRIVER_ID_COLUMNS, RACE, TEAM_RACE_KEY
from stablemate.operators.relational import aggregate
from stablemate.operators.sessions import fit_degradation_slope

# Slopes that differ by less than this many seconds per lap are treated as equal.
DIFFERENCE_TOLERANCE = 1e-6

DRIVER_COMPOUND_KEY = ["session_key", *TEAM_RACE_KEY, "driver_id", "compound"]


def enrich_stint_laps(
    stint_laps: DataFrame, session_bridge: DataFrame, cars: DataFrame
) -> DataFrame:
    """Add race, driver and team to the clean laps of stints with a known compound.

    A car is dropped unless its number matches exactly one result in the race, with a non-null driver and team.
    """
    id_aggs = ("max(driver_id) AS driver_id", "max(constructor_id) AS constructor_id")
    car_lookup = aggregate(
        cars, [*RACE, "number"], "count(*) AS claims", *id_aggs
    ).filter("claims = 1 AND driver_id IS NOT NULL AND constructor_id IS NOT NULL")
    entrants = skew_aware_join(
        car_lookup, session_bridge.selectExpr("session_key", *RACE), RACE
    )
    laps = stint_laps.filter("compound IS NOT NULL AND nanos IS NOT NULL")
    return (
        laps.selectExpr("*", "string(driver_number) AS number")
        .join(entrants.hint("merge"), ["session_key", "number"])
        .selectExpr(
            *DRIVER_COMPOUND_KEY,
            "stint_number",
            "lap",
            "stint_lap",
            "nanos",
            "nanos / 1E9 AS lap_duration_s",
        )
    )


def compare_tyre_management(stint_pace: DataFrame) -> DataFrame:
    """Compare teammates on each compound that both ran in a session, weighting stints by clean lap count."""
    metrics = {
        "stints": "count(*)",
        "clean_laps": "sum(clean_laps)",
        **{
            name: f"sum({name} * clean_laps) / sum(nvl2({name}, clean_laps, NULL))"
            for name in ("mean_lap_s", "seconds_per_lap")
        },
    }
    stints = fit_degradation_slope(stint_pace, [*DRIVER_COMPOUND_KEY, "stint_number"])
    driver_stats = aggregate(
        stints,
        DRIVER_COMPOUND_KEY,
        *(f"{expr} AS {name}" for name, expr in metrics.items()),
    )
    join_keys = ["session_key", *TEAM_RACE_KEY, "compound"]
    left, right = (
        driver_stats.selectExpr(
            *join_keys,
            f"driver_id AS driver_{n}_id",
            *(f"{name} AS d{n}_{name}" for name in metrics),
        )
        for n in SIDES
    )
    lower_wear_expr = f"""CASE WHEN d2_seconds_per_lap - d1_seconds_per_lap >= {DIFFERENCE_TOLERANCE} THEN driver_1_id
                       WHEN d1_seconds_per_lap - d2_seconds_per_lap >= {DIFFERENCE_TOLERANCE} THEN driver_2_id END"""
    pairs = left.join(right, join_keys).filter("driver_1_id < driver_2_id")
    metric_columns = (f"d{n}_{name}" for name in metrics for n in SIDES)
    return pairs.selectExpr(
        *join_keys,
        *DRIVER_ID_COLUMNS,
        *metric_columns,
        f"{lower_wear_expr} AS gentler_driver_id",
    )
