"""Race pace and consistency."""

from pyspark.sql import DataFrame

from stablemate.functions.exact import rounded_mean, to_millis, to_seconds
from stablemate.functions.sides import render_for_both_sides, winner
from stablemate.keys import PAIRING_KEY, TEAM_RACE_KEY, TEAM_SEASON_KEY
from stablemate.operators.relational import aggregate
from stablemate.operators.teammates import (
    get_selectable_pairings,
    members,
    filter_pairs_with_codes,
)


def get_pace_by_round(pace_summary: DataFrame, race_h2h: DataFrame) -> DataFrame:
    """Return both drivers' pace in each race for the pairing's team, including races with a different teammate."""
    joined = members(get_selectable_pairings(race_h2h)).join(
        pace_summary, [*TEAM_SEASON_KEY, "driver_code"]
    )
    pace_columns = (
        "lap_count",
        "median_lap_s",
        "fastest_lap_s",
        "p25_lap_s",
        "p75_lap_s",
    )
    spread_columns = ("iqr_s", "stddev_lap_s", "consistency_score")
    return joined.selectExpr(
        *PAIRING_KEY,
        "round",
        "driver_id",
        "driver_code",
        "round_label",
        *pace_columns,
        *spread_columns,
    )


def compute_season_averages(pace_summary: DataFrame, pairings: DataFrame) -> DataFrame:
    """Compute unweighted means of per-race metrics for each pairing and driver code, over races with that team."""
    driver_key = [*TEAM_SEASON_KEY, "driver_code"]
    mean_exprs = {
        "avg_consistency": rounded_mean("consistency_score", 1),
        "avg_median_lap": rounded_mean("median_lap_s", 3),
        "avg_stddev": rounded_mean("stddev_lap_s", 3),
    }
    averages = aggregate(
        pace_summary,
        driver_key,
        *(f"{expr} AS {name}" for name, expr in mean_exprs.items()),
    )
    return (
        members(pairings)
        .join(averages, driver_key)
        .selectExpr(*PAIRING_KEY, "driver_code", *mean_exprs)
    )


def compute_consistency_stats(
    pace_summary: DataFrame, race_h2h: DataFrame
) -> DataFrame:
    """Pivot season consistency metrics to one row per pairing, for pairings where both drivers have clean laps."""
    pivoted = aggregate(
        compute_season_averages(pace_summary, get_selectable_pairings(race_h2h)),
        PAIRING_KEY,
        *render_for_both_sides(
            timed="any(driver_code = driver_{n}_code)",
            avg_consistency="max(if(driver_code = driver_{n}_code, avg_consistency, NULL))",
            avg_stddev="max(if(driver_code = driver_{n}_code, avg_stddev, NULL))",
        ),
    )
    return pivoted.filter("d1_timed AND d2_timed").drop("d1_timed", "d2_timed")


def compute_time_gap(lap_pace: DataFrame, race_h2h: DataFrame) -> DataFrame:
    """Compare teammates' total time per race over their common clean laps. A positive gap favours driver 1.

    Lap arrays are bounded by the race distance and teams have few cars, so each team's laps are collected into one
    row per race. This reads the laps once and avoids a self-join. Each pair of cars is compared once, ordered by
    driver code, then mapped to the pairing's driver order.
    """
    teams = aggregate(
        lap_pace.filter("constructor_id IS NOT NULL AND driver_code IS NOT NULL"),
        [*TEAM_RACE_KEY, "round_label"],
        "collect_list(struct(driver_code, lap_number, lap_time_s)) AS cars",
    )
    car_pairs = teams.selectExpr(
        "*", "inline(cars) AS (low_code, low_laps, low_times)"
    ).selectExpr(
        "*",
        "inline(filter(cars, car -> car.driver_code > low_code)) AS (high_code, high_laps, high_times)",
    )

    def sum_common_lap_times(side: str, other_side: str) -> str:
        common_lap_ms = (
            f"if(array_contains({other_side}_laps, lap), {to_millis('time')}, 0L)"
        )
        times = f"zip_with({side}_laps, {side}_times, (lap, time) -> {common_lap_ms})"
        return f"sum(aggregate({times}, 0L, (total, time) -> total + time)) AS {side}_total"

    totals = aggregate(
        car_pairs,
        [*TEAM_RACE_KEY, "round_label", "low_code", "high_code"],
        sum_common_lap_times("low", "high"),
        sum_common_lap_times("high", "low"),
    ).filter("low_total > 0 AND high_total > 0")
    pairings = get_selectable_pairings(race_h2h).selectExpr(
        "*",
        "least(driver_1_code, driver_2_code) AS low_code",
        "greatest(driver_1_code, driver_2_code) AS high_code",
    )
    joined = pairings.join(
        totals, [*TEAM_SEASON_KEY, "low_code", "high_code"]
    ).selectExpr(
        "*",
        *render_for_both_sides(
            millis="if(driver_{n}_code = low_code, low_total, high_total)"
        ),
    )
    return joined.selectExpr(
        *PAIRING_KEY,
        "round",
        "round_label",
        *render_for_both_sides(total_time=to_seconds("d{n}_millis")),
        to_seconds("d2_millis - d1_millis") + " AS time_gap_s",
        winner("d{n}_millis < d{other}_millis", draw="Even") + " AS faster_driver",
    )


def get_pairing_lap_lists(lap_pace: DataFrame, race_h2h: DataFrame) -> DataFrame:
    """Return both drivers' clean lap arrays for every race they entered as teammates."""
    pairing_rounds = (
        filter_pairs_with_codes(race_h2h).selectExpr(*PAIRING_KEY, "round").distinct()
    )
    laps = lap_pace.join(members(pairing_rounds), [*TEAM_RACE_KEY, "driver_code"])
    return laps.selectExpr(
        *PAIRING_KEY,
        "round",
        "lap_number",
        "driver_id",
        "driver_code",
        "lap_time_s",
        "position",
        "round_label",
    )
