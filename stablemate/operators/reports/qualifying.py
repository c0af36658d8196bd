"""Report datasets for qualifying head-to-heads."""

from pyspark.sql import DataFrame

from stablemate.functions.sides import render_for_both_sides
from stablemate.keys import (
    HEAD_TO_HEAD_KEY,
    DRIVER_ID_COLUMNS,
    PAIRING_KEY,
    TEAM_SEASON_KEY,
)
from stablemate.operators import tallies
from stablemate.operators.relational import (
    PRECEDING_ROWS_FRAME,
    FULL_PARTITION_FRAME,
    aggregate,
    over,
)
from stablemate.operators.teammates import filter_pairs_with_codes


def stats(qualifying_h2h: DataFrame, race_h2h: DataFrame) -> DataFrame:
    """Compute qualifying wins, mean gap and the number of sessions compared for each pairing that raced."""
    race_counts = aggregate(
        filter_pairs_with_codes(race_h2h),
        PAIRING_KEY,
        "count(DISTINCT round) AS total_race_rounds",
    )
    return race_counts.join(
        tallies.qualifying(qualifying_h2h), PAIRING_KEY, "left"
    ).selectExpr(
        *PAIRING_KEY,
        "coalesce(quali_compared_rounds, 0) AS quali_compared_rounds",
        "total_race_rounds",
        *render_for_both_sides(quali_wins="coalesce(d{n}_quali_wins, 0)"),
        "avg_gap_ms",
    )


def compute_session_gaps(qualifying_h2h: DataFrame) -> DataFrame:
    """Return the gap for each session where both drivers set a time, with labels such as ``ZED (89900 ms)``."""
    return filter_pairs_with_codes(qualifying_h2h.filter("both_set_time")).selectExpr(
        *HEAD_TO_HEAD_KEY,
        "round_label",
        "gap_ms",
        "abs(gap_ms) AS gap_abs_ms",
        "faster_driver_code",
        *render_for_both_sides(
            label="concat(driver_{n}_code, ' (', string(driver_{n}_time_ms), ' ms)')"
        ),
    )


def detect_form_shift(qualifying_h2h: DataFrame) -> DataFrame:
    """Find the least-squares change point in two teammates' mean qualifying gap over a season.

    Each segment needs at least two sessions, and ties go to the earliest split. With k of n gaps before the split,
    the best split maximises (n * prefix sum - k * total sum)^2 / (k * (n - k)). Scores are compared by integer
    quotient and then remainder, so rounding errors cannot affect the result.
    """
    pair_key = [*TEAM_SEASON_KEY, *DRIVER_ID_COLUMNS]
    preceding_window = over(pair_key, f"round {PRECEDING_ROWS_FRAME}")
    season_window = over(pair_key, f"round {FULL_PARTITION_FRAME}")
    gap_sums = qualifying_h2h.filter("both_set_time").selectExpr(
        *pair_key,
        "round",
        f"count(*) {preceding_window} AS k",
        f"sum(gap_ms) {preceding_window} AS early",
        f"count(*) {season_window} AS n",
        f"sum(gap_ms) {season_window} AS total",
    )
    contrast = "CAST(n * early - k * total AS DECIMAL(18))"
    denominator = "(k * (n - k))"
    remainder = f"{contrast} * {contrast} % {denominator}"
    score = f"struct(({contrast} * {contrast} - {remainder}) / {denominator}, double({remainder}) / {denominator}, -k)"
    split = "struct(round AS shift_round, early / k AS gap_before_ms, (total - early) / (n - k) AS gap_after_ms)"
    is_valid_split = "k >= 2 AND n - k >= 2"
    best_split = f"max_by(if({is_valid_split}, {split}, NULL), if({is_valid_split}, {score}, NULL)) AS best"
    return aggregate(
        gap_sums, pair_key, "count(*) AS rounds_compared", best_split
    ).selectExpr(
        *pair_key,
        "rounds_compared",
        "best.*",
        "best.gap_after_ms - best.gap_before_ms AS shift_ms",
        "best.gap_after_ms * best.gap_before_ms < 0 AS lead_changed",
    )
