"""Report datasets for pit stop performance and strategy."""

from pyspark.sql import DataFrame

from stablemate.keys import HEAD_TO_HEAD_KEY, RACE, DRIVER_RACE_KEY
from stablemate.lists import explode_arrays
from stablemate.operators import tallies
from stablemate.operators.relational import aggregate
from stablemate.operators.teammates import unpivot_drivers, filter_pairs_with_codes


def compute_stats(pit_stop_h2h: DataFrame) -> DataFrame:
    """Compute each teammate's mean pit stop duration and how often they pitted first."""
    return tallies.pit_stops(filter_pairs_with_codes(pit_stop_h2h))


def unpivot_by_driver(pit_stop_h2h: DataFrame) -> DataFrame:
    """Unpivot each paired stop into one row per teammate, with its lap and duration."""
    return unpivot_drivers(
        filter_pairs_with_codes(pit_stop_h2h),
        [*HEAD_TO_HEAD_KEY, "driver_1_stop_number AS stop_number"],
        round_label="round_label",
        driver_code="driver_{n}_code",
        lap_number="driver_{n}_lap",
        pit_duration_s="driver_{n}_pit_duration_s",
    )


def get_laps_around_stops(pit_stop_h2h: DataFrame, lap_lists: DataFrame) -> DataFrame:
    """Return the laps needed by :func:`compute_undercut_outcomes`.

    The join runs before the per-driver arrays are exploded, to avoid joining every lap.
    """
    lap_numbers_expr = "array(least(driver_1_lap, driver_2_lap) - 1, greatest(driver_1_lap, driver_2_lap) + 1)"
    driver_stops = pit_stop_h2h.selectExpr(
        "*", "explode(array(driver_1_id, driver_2_id)) AS driver_id"
    )
    required_laps = aggregate(
        driver_stops,
        DRIVER_RACE_KEY,
        f"flatten(collect_set({lap_numbers_expr})) AS wanted",
    )
    array_columns = ("lap_number", "position")
    laps = explode_arrays(
        lap_lists.selectExpr(*DRIVER_RACE_KEY, *array_columns)
        .hint("merge")
        .join(required_laps, DRIVER_RACE_KEY),
        array_columns,
    )
    return laps.filter("array_contains(wanted, lap_number)").drop("wanted")


def compute_undercut_outcomes(pit_stop_h2h: DataFrame, laps: DataFrame) -> DataFrame:
    """Classify whether pitting first (``undercut``) or staying out (``overcut``) swapped two teammates on track.

    The early driver's lead is measured on the lap before the first stop and the lap after the second.
    A single join fetches all four positions, so the lap table is scanned once.
    """
    stop_key = [
        *RACE,
        "constructor_id",
        "stop_number",
        "early_driver_id",
        "late_driver_id",
        "early_lap",
        "late_lap",
    ]
    stops = pit_stop_h2h.filter("driver_1_lap != driver_2_lap").selectExpr(
        "*",
        "driver_1_stop_number AS stop_number",
        "if(driver_1_lap < driver_2_lap, driver_1_id, driver_2_id) AS early_driver_id",
        "if(driver_1_lap < driver_2_lap, driver_2_id, driver_1_id) AS late_driver_id",
        "least(driver_1_lap, driver_2_lap) AS early_lap",
        "greatest(driver_1_lap, driver_2_lap) AS late_lap",
    )
    comparison_laps = {"lead_before": "early_lap - 1", "lead_after": "late_lap + 1"}
    positions = (
        stops.selectExpr(
            *stop_key, "explode(array(early_driver_id, late_driver_id)) AS driver_id"
        )
        .selectExpr(
            "*", f"explode(array({', '.join(comparison_laps.values())})) AS lap_number"
        )
        .join(
            laps.selectExpr(*DRIVER_RACE_KEY, "lap_number", "position"),
            [*DRIVER_RACE_KEY, "lap_number"],
            "left",
        )
    )

    def position_expr(driver: str, lap: str) -> str:
        return f"max(if(driver_id = {driver}_driver_id AND lap_number = {lap}, position, NULL))"

    lead_exprs = [
        f"{position_expr('late', lap)} - {position_expr('early', lap)} AS {name}"
        for name, lap in comparison_laps.items()
    ]
    outcome = """CASE WHEN coalesce(lead_before, 0) = 0 OR coalesce(lead_after, 0) = 0 THEN 'unknown'
                      WHEN lead_before < 0 AND lead_after > 0 THEN 'undercut'
                      WHEN lead_before > 0 AND lead_after < 0 THEN 'overcut'
                      ELSE 'held' END"""
    return aggregate(positions, stop_key, *lead_exprs).selectExpr(
        "*", f"{outcome} AS outcome"
    )
