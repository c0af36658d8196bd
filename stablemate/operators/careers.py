"""Team line-ups within a season and teammate head-to-head records across all seasons and series."""

from pyspark.sql import DataFrame

from stablemate.functions.exact import exact_sum
from stablemate.functions.sides import render_for_both_sides, winner
from stablemate.keys import DRIVER_ID_COLUMNS, TEAM_RACE_KEY, TEAM_SEASON_KEY
from stablemate.operators.head_to_head import RACE_WIN_CONDITIONS
from stablemate.operators.relational import aggregate, exact_median, over


def lineup_spells(results: DataFrame) -> DataFrame:
    """Group each team's consecutive races with the same line-up into spells, listing the drivers who joined or left.

    Races that a team missed do not end a spell. Returning to an earlier line-up starts a new spell.
    """
    valid_results = results.filter(
        "driver_id IS NOT NULL AND constructor_id IS NOT NULL"
    )
    season_window = over(TEAM_SEASON_KEY, "round")
    lineups = (
        aggregate(
            valid_results,
            TEAM_RACE_KEY,
            "sort_array(collect_set(driver_id)) AS driver_ids",
        )
        .selectExpr("*", f"lag(driver_ids) {season_window} AS previous_ids")
        .selectExpr(
            "*",
            f"int(count_if(NOT driver_ids <=> previous_ids) {season_window}) AS spell",
        )
    )
    spells = aggregate(
        lineups,
        [*TEAM_SEASON_KEY, "spell"],
        "min(round) AS first_round",
        "max(round) AS last_round",
        "count(*) AS rounds",
        "min_by(driver_ids, round) AS driver_ids",
        "min_by(coalesce(previous_ids, driver_ids), round) AS previous_ids",
    )
    return spells.selectExpr(
        "*",
        "array_except(driver_ids, previous_ids) AS joined_ids",
        "array_except(previous_ids, driver_ids) AS departed_ids",
    ).drop("previous_ids")


def head_to_head(qualifying_h2h: DataFrame, race_h2h: DataFrame) -> DataFrame:
    """Return the career head-to-head record for each pair of teammates.

    Pairs are keyed by driver id because driver codes are neither stable nor unique.
    """
    race_stats = aggregate(
        race_h2h.selectExpr(
            "*", winner(*RACE_WIN_CONDITIONS, award="'{n}'") + " AS winning_side"
        ),
        DRIVER_ID_COLUMNS,
        "count(*) AS races",
        f"count(DISTINCT {', '.join(TEAM_SEASON_KEY)}) AS team_seasons",
        "min(season) AS first_season",
        "max(season) AS last_season",
        *render_for_both_sides(
            race_wins="count_if(winning_side = '{n}')",
            points=exact_sum("coalesce(driver_{n}_points, 0)"),
        ),
    )
    timed_pairs = qualifying_h2h.filter("both_set_time")
    qualifying_stats = aggregate(
        timed_pairs,
        DRIVER_ID_COLUMNS,
        "count_if(gap_ms < 0) AS d1_quali_wins",
        "count_if(gap_ms > 0) AS d2_quali_wins",
    ).join(
        exact_median(
            timed_pairs, DRIVER_ID_COLUMNS, "gap_ms", "median_gap_ms", bucket_bits=6
        ),
        DRIVER_ID_COLUMNS,
    )
    return race_stats.join(qualifying_stats, DRIVER_ID_COLUMNS, "left").fillna(
        0, ["d1_quali_wins", "d2_quali_wins"]
    )
