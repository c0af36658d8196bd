"""Approximate statistics across all series, using mergeable sketches whose size does not grow with the data."""

from pyspark.sql import DataFrame

from stablemate.joins import skew_aware_join
from stablemate.keys import RACE
from stablemate.operators.relational import aggregate

QUANTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75, "p95": 0.95}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# 2**15 HyperLogLog registers give a standard error of about 0.6 percent.
LOG2_REGISTERS = 15


def circuit_pace(laps: DataFrame, schedule: DataFrame) -> DataFrame:
    """Estimate lap time quantiles per circuit and season over all timed laps, including slow laps.

    ``laps`` contains per-driver arrays, which are exploded only after the join to circuits.
    """
    circuits = schedule.filter("circuit_id IS NOT NULL").selectExpr(*RACE, "circuit_id")
    quantiles_sql = ", ".join(f"{quantile}D" for quantile in QUANTILES.values())
    lap_times = skew_aware_join(laps, circuits, RACE).selectExpr(
        "circuit_id", "season", "explode_outer(lap_time_s) AS lap_time_s"
    )
    lap_quantiles = aggregate(
        lap_times.filter("lap_time_s IS NOT NULL"),
        ["circuit_id", "season"],
        "count(*) AS laps",
        f"percentile_approx(lap_time_s, array({quantiles_sql}), {QUANTILE_ACCURACY}) AS times",
    )
    return lap_quantiles.selectExpr(
        "circuit_id",
        "season",
        "laps",
        *(f"times[{index}] AS {name}_lap_s" for index, name in enumerate(QUANTILES)),
    )


def field_sizes(results: DataFrame) -> DataFrame:
    """Estimate distinct driver and team counts, both per season and cumulatively.

    Results are scanned once. Cumulative counts are computed by merging sketches over one row per season.
    """

    def build_sketch_expr(column: str) -> str:
        """Build an HLL aggregate expression. Ids are prefixed because sketches ignore empty strings."""
        return f"hll_sketch_agg(concat('#', {column}), {LOG2_REGISTERS})"

    season_sketches = aggregate(
        results,
        ["season"],
        "count(*) AS entries",
        f"{build_sketch_expr('driver_id')} AS driver_sketch",
        f"{build_sketch_expr('constructor_id')} AS team_sketch",
    )
    return season_sketches.selectExpr(
        "season",
        "entries",
        "hll_sketch_estimate(driver_sketch) AS drivers",
        "hll_sketch_estimate(team_sketch) AS teams",
        "hll_sketch_estimate(hll_union_agg(driver_sketch) OVER (ORDER BY season)) AS drivers_so_far",
        "hll_sketch_estimate(hll_union_agg(team_sketch) OVER (ORDER BY season)) AS teams_so_far",
    )
