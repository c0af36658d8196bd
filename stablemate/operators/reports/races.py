"""Report datasets for race and sprint head-to-heads: wins, points and places gained."""

from pyspark.sql import DataFrame

from stablemate.functions.exact import exact_difference, rounded_mean
from stablemate.functions.sides import TIE, render_for_both_sides, winner, wins
from stablemate.keys import HEAD_TO_HEAD_KEY, PAIRING_KEY, SEASON_KEY
from stablemate.operators import tallies
from stablemate.operators.relational import aggregate, over, union_all
from stablemate.operators.teammates import (
    get_selectable_pairings,
    members,
    unpivot_drivers,
    filter_pairs_with_codes,
)

RACE_SCORE_COLUMNS = [
    "d1_race_wins",
    "d2_race_wins",
    "d1_total_points",
    "d2_total_points",
]

# Places gained are comparable only if both drivers started from the grid and were classified. Gains are positive.
BOTH_HAVE_GRID_AND_FINISH = "driver_1_grid > 0 AND driver_2_grid > 0 AND driver_1_finish > 0 AND driver_2_finish > 0"
PLACES_GAINED_TEMPLATE = "driver_{n}_grid - driver_{n}_finish"

SEASON_TO_DATE_WINDOW = over(PAIRING_KEY, "round")


def stats(race_h2h: DataFrame) -> DataFrame:
    """Compute each pairing's head-to-head wins and points over the races they drove together."""
    return tallies.races(filter_pairs_with_codes(race_h2h)).selectExpr(
        *PAIRING_KEY, *RACE_SCORE_COLUMNS
    )


def compute_scores(race_h2h: DataFrame) -> DataFrame:
    """Compute the :func:`stats` columns plus each pairing's round count and latest round."""
    return tallies.races(filter_pairs_with_codes(race_h2h)).selectExpr(
        *PAIRING_KEY, "total_rounds", "last_round", *RACE_SCORE_COLUMNS
    )


def sprint_stats(sprint_h2h: DataFrame, race_h2h: DataFrame) -> DataFrame:
    """Compute sprint wins and points for each pairing that raced. With no sprints, counts are 0 and points are null."""
    sprint_totals = get_selectable_pairings(race_h2h).join(
        tallies.aggregate_sprints(sprint_h2h), PAIRING_KEY, "left"
    )
    return sprint_totals.selectExpr(
        *PAIRING_KEY,
        "coalesce(sprint_rounds, 0) AS sprint_rounds",
        *render_for_both_sides(
            sprint_wins="coalesce(d{n}_sprint_wins, 0)",
            sprint_points="d{n}_sprint_points",
        ),
    )


def sprint_points_by_round(sprint_h2h: DataFrame) -> DataFrame:
    """Return each teammate's points per sprint."""
    pairs = filter_pairs_with_codes(sprint_h2h)
    return unpivot_drivers(
        pairs,
        HEAD_TO_HEAD_KEY,
        round_label="round_label",
        driver_code="driver_{n}_code",
        points="driver_{n}_points",
    )


def wins_by_driver(qualifying_h2h: DataFrame, race_h2h: DataFrame) -> DataFrame:
    """Count wins per pairing, contest and driver code. Drivers with no wins are omitted."""
    contests = (
        ("qualifying", qualifying_h2h, "faster_driver_code"),
        ("race", race_h2h, "race_winner_code"),
    )
    outcomes = union_all(
        filter_pairs_with_codes(mart).selectExpr(
            *PAIRING_KEY, f"'{contest}' AS contest", f"{winner_column} AS driver_code"
        )
        for contest, mart, winner_column in contests
    )
    winners = outcomes.filter(f"driver_code != '{TIE}'")
    return aggregate(
        winners, [*PAIRING_KEY, "contest", "driver_code"], "count(*) AS wins"
    )


def get_championship_points(trajectory: DataFrame, race_h2h: DataFrame) -> DataFrame:
    """Return the full-season standings of both drivers in each pairing.

    Standings list a driver under their first team, so the join key uses the driver code and excludes the team.
    """
    standings = trajectory.withColumnRenamed(
        "constructor_id", "standings_constructor_id"
    )
    joined = members(get_selectable_pairings(race_h2h)).join(
        standings, [*SEASON_KEY, "driver_code"]
    )
    return joined.selectExpr(
        *PAIRING_KEY,
        *(column for column in standings.columns if column not in SEASON_KEY),
    )


def points_swing(race_h2h: DataFrame) -> DataFrame:
    """Compute the teammates' points difference per race, excluding ties. A positive swing favours driver 1."""
    return filter_pairs_with_codes(
        race_h2h.filter("driver_1_points != driver_2_points")
    ).selectExpr(
        *HEAD_TO_HEAD_KEY,
        "round_label",
        exact_difference("driver_1_points", "driver_2_points") + " AS points_swing",
        winner("driver_{n}_points > driver_{other}_points") + " AS points_leader",
    )


def position_gap(race_h2h: DataFrame) -> DataFrame:
    """Compute the gap between teammates' finishing positions. A positive gap favours driver 1."""
    only_driver_2_won = (
        "race_winner_code = driver_2_code AND race_winner_code != driver_1_code"
    )
    winner_finish = f"string(if({only_driver_2_won}, driver_2_finish, driver_1_finish))"
    return filter_pairs_with_codes(race_h2h).selectExpr(
        *HEAD_TO_HEAD_KEY,
        "round_label",
        "driver_2_finish - driver_1_finish AS position_gap",
        "race_winner_code AS h2h_winner",
        f"concat('H2H Winner: ', race_winner_code, ' (P', {winner_finish}, ')') AS winner_label",
    )


def compute_cumulative_wins(race_h2h: DataFrame) -> DataFrame:
    """Compute each teammate's running count of head-to-head race wins within a pairing."""
    running_wins = filter_pairs_with_codes(race_h2h).selectExpr(
        "*",
        *render_for_both_sides(
            wins=f"{wins('race_winner_code')} {SEASON_TO_DATE_WINDOW}"
        ),
    )
    return unpivot_drivers(
        running_wins,
        HEAD_TO_HEAD_KEY,
        round_label="round_label",
        driver_code="driver_{n}_code",
        cumulative_wins="d{n}_wins",
    )


def compute_cumulative_places_gained(race_h2h: DataFrame) -> DataFrame:
    """Compute each teammate's places gained per race and their running total within a pairing."""
    comparable_races = filter_pairs_with_codes(
        race_h2h.filter(BOTH_HAVE_GRID_AND_FINISH)
    )
    return unpivot_drivers(
        comparable_races.selectExpr(
            "*",
            *render_for_both_sides(
                total=f"sum({PLACES_GAINED_TEMPLATE}) {SEASON_TO_DATE_WINDOW}"
            ),
        ),
        HEAD_TO_HEAD_KEY,
        round_label="round_label",
        driver_code="driver_{n}_code",
        places_gained=PLACES_GAINED_TEMPLATE,
        cumulative_places_gained="d{n}_total",
    )


def places_gained_stats(race_h2h: DataFrame) -> DataFrame:
    """Compute each teammate's mean and maximum places gained, or null if the pairing has no comparable race."""
    gain_expr = f"if({BOTH_HAVE_GRID_AND_FINISH}, {PLACES_GAINED_TEMPLATE}, NULL)"
    return aggregate(
        filter_pairs_with_codes(race_h2h),
        PAIRING_KEY,
        *render_for_both_sides(
            avg_places=rounded_mean(gain_expr, 1), best_recovery=f"max({gain_expr})"
        ),
    )
