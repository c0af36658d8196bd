"""Report datasets for reliability: DNF counts, causes and points lost."""

from pyspark.sql import DataFrame

from stablemate.functions.exact import to_exact_decimal, rounded_ratio
from stablemate.functions.sides import render_for_both_sides
from stablemate.joins import skew_aware_join
from stablemate.keys import (
    HEAD_TO_HEAD_KEY,
    PAIRING_KEY,
    RACE,
    SEASON_KEY,
    DRIVER_RACE_KEY,
)
from stablemate.operators import tallies
from stablemate.operators.dimensions import FINISHED, with_dnf_category
from stablemate.operators.relational import aggregate, over
from stablemate.operators.teammates import unpivot_drivers, filter_pairs_with_codes

IS_DNF = f"dnf_category != '{FINISHED}'"


def stats(race_h2h: DataFrame) -> DataFrame:
    """Compute each teammate's DNF count, finish rate (rounded to a whole percent) and mechanical failure count."""
    percent_finished = rounded_ratio("100 * (total_rounds - d{n}_dnfs)", "total_rounds")
    return tallies.races(
        filter_pairs_with_codes(race_h2h), *tallies.DNF_AGGREGATES
    ).selectExpr(
        *PAIRING_KEY,
        "total_rounds",
        *render_for_both_sides(
            dnfs="d{n}_dnfs",
            reliability_pct=f"double({percent_finished})",
            mechanical="d{n}_mechanical",
        ),
    )


def build_dnf_log(race_h2h: DataFrame) -> DataFrame:
    """Return one row per DNF, with its cause and the teammate's points."""
    return unpivot_drivers(
        filter_pairs_with_codes(race_h2h),
        HEAD_TO_HEAD_KEY,
        race="round_label",
        driver_code="driver_{n}_code",
        status="driver_{n}_status",
        dnf_category="driver_{n}_dnf_category",
        teammate_points="driver_{other}_points",
    ).filter(IS_DNF)


def count_dnfs_by_category(race_h2h: DataFrame) -> DataFrame:
    """Count DNFs per pairing, driver code and category."""
    return aggregate(
        build_dnf_log(race_h2h),
        [*PAIRING_KEY, "driver_code", "dnf_category"],
        "count(*) AS dnf_count",
    )


def points_lost(results: DataFrame, laps: DataFrame, statuses: DataFrame) -> DataFrame:
    """Estimate points lost per DNF from the points awarded in that race for the car's last running position."""
    last_positions = aggregate(
        laps.filter("lap_number IS NOT NULL AND position IS NOT NULL"),
        DRIVER_RACE_KEY,
        "max_by(position, lap_number) AS running_position",
    )
    points_by_position = aggregate(
        results.withColumnRenamed("finish_position", "running_position"),
        [*RACE, "running_position"],
        "max(points) AS payout",
    )
    dnfs = with_dnf_category(results, statuses).filter(
        f"driver_id IS NOT NULL AND {IS_DNF}"
    )
    dnfs = skew_aware_join(
        dnfs.join(last_positions, DRIVER_RACE_KEY, "left"),
        points_by_position,
        [*RACE, "running_position"],
        "left",
    )
    points_lost_expr = f"greatest({to_exact_decimal('coalesce(payout, 0)')} - {to_exact_decimal('coalesce(points, 0)')}, 0)"
    return dnfs.selectExpr(
        *DRIVER_RACE_KEY,
        "constructor_id",
        "dnf_category",
        "running_position",
        "coalesce(payout, 0) AS projected_points",
        f"double({points_lost_expr}) AS points_lost",
        f"double(sum({points_lost_expr}) {over([*SEASON_KEY, 'driver_id'], 'round')}) AS season_points_lost",
    )
