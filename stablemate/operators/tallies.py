"""Per-pairing season aggregates, shared by the season summary and the reports."""

from pyspark.sql import DataFrame

from stablemate.functions.exact import exact_sum, rounded_mean
from stablemate.functions.sides import render_for_both_sides, wins
from stablemate.keys import PAIRING_KEY
from stablemate.operators.dimensions import FINISHED
from stablemate.operators.relational import aggregate

DNF_AGGREGATES = render_for_both_sides(
    dnfs=f"count_if(driver_{{n}}_dnf_category != '{FINISHED}')",
    mechanical="count_if(driver_{n}_dnf_category = 'mechanical')",
)


def qualifying(qualifying_h2h: DataFrame) -> DataFrame:
    """Aggregate qualifying wins and mean absolute gap over sessions where both drivers set a time."""
    return aggregate(
        qualifying_h2h.filter("both_set_time"),
        PAIRING_KEY,
        "count(*) AS quali_compared_rounds",
        *render_for_both_sides(quali_wins=wins("faster_driver_code")),
        f"{rounded_mean('abs(gap_ms)', 0)} AS avg_gap_ms",
    )


def races(race_h2h: DataFrame, *extra_aggregates: str) -> DataFrame:
    """Aggregate race wins and points, excluding sprints, plus ``extra_aggregates`` such as :data:`DNF_AGGREGATES`."""
    return aggregate(
        race_h2h,
        PAIRING_KEY,
        "count(*) AS total_rounds",
        "max(round) AS last_round",
        *render_for_both_sides(
            race_wins=wins("race_winner_code"),
            total_points=exact_sum("driver_{n}_points"),
        ),
        *extra_aggregates,
    )


def aggregate_sprints(sprint_h2h: DataFrame) -> DataFrame:
    """Aggregate sprint wins, points and sprint qualifying wins.

    Qualifying wins compare raw grid positions, so 0 (a pit lane start) ranks ahead of any other.
    """
    return aggregate(
        sprint_h2h,
        PAIRING_KEY,
        "count(*) AS sprint_rounds",
        *render_for_both_sides(
            sprint_wins=wins("sprint_winner_code"),
            sprint_points=exact_sum("driver_{n}_points"),
            sprint_quali_wins="count_if(driver_{n}_grid < driver_{other}_grid)",
        ),
    )


def pit_stops(pit_stop_h2h: DataFrame) -> DataFrame:
    """Aggregate each driver's mean pit stop duration and how often they pitted first, over the stops both made."""
    return aggregate(
        pit_stop_h2h,
        PAIRING_KEY,
        *render_for_both_sides(
            avg_pit=rounded_mean("driver_{n}_pit_duration_s", 2),
            pitted_first=wins("pitted_first_code"),
        ),
    )
