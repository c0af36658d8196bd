"""Season-level datasets: championship standings and each pairing's summary."""

from pyspark.sql import DataFrame

from stablemate.functions.sides import SIDES, winner
from stablemate.keys import PAIRING_KEY, DRIVER_RACE_KEY
from stablemate.operators import tallies
from stablemate.operators.dimensions import with_race_labels

# Maps each verdict column to the SQL condition template that determines its winner.
VERDICT_CONDITIONS = {
    "quali_verdict": "d{n}_quali_wins > d{other}_quali_wins",
    "race_verdict": "d{n}_race_wins > d{other}_race_wins",
    "points_verdict": "d{n}_total_points > d{other}_total_points",
    "reliability_verdict": "d{n}_dnfs < d{other}_dnfs",
    "pit_verdict": "d{n}_avg_pit > 0 AND d{n}_avg_pit < d{other}_avg_pit",
    "sprint_race_verdict": "d{n}_sprint_wins > d{other}_sprint_wins",
    "sprint_quali_verdict": "d{n}_sprint_quali_wins > d{other}_sprint_quali_wins",
}


def build_points_trajectory(standings: DataFrame, races: DataFrame) -> DataFrame:
    """Return the official standings after each race, with race labels.

    Totals are read from the standings rather than summed from results, so they reflect penalties.
    """
    columns = (
        "driver_code",
        "driver_name",
        "constructor_id",
        "standings_position",
        "cumulative_points",
        "wins",
    )
    return with_race_labels(standings.selectExpr(*DRIVER_RACE_KEY, *columns), races)


def season_summary(
    qualifying_h2h: DataFrame,
    race_h2h: DataFrame,
    sprint_h2h: DataFrame,
    pit_stop_h2h: DataFrame,
) -> DataFrame:
    """Summarise the season of each pairing that raced. Missing qualifying, sprint and pit stop metrics default to 0."""
    summary = tallies.races(race_h2h, *tallies.DNF_AGGREGATES)
    race_columns = summary.columns
    for totals in (
        tallies.qualifying(qualifying_h2h),
        tallies.aggregate_sprints(sprint_h2h),
        tallies.pit_stops(pit_stop_h2h),
    ):
        summary = summary.join(totals, PAIRING_KEY, "left")
    summary = summary.fillna(
        0, [column for column in summary.columns if column not in race_columns]
    )

    def driver_columns(metric: str) -> list[str]:
        return [f"d{side}_{metric}" for side in SIDES]

    def verdict_expr(name: str) -> str:
        return f"{winner(VERDICT_CONDITIONS[name])} AS {name}"

    return summary.selectExpr(
        *PAIRING_KEY,
        *driver_columns("quali_wins"),
        verdict_expr("quali_verdict"),
        *driver_columns("race_wins"),
        verdict_expr("race_verdict"),
        *driver_columns("total_points"),
        verdict_expr("points_verdict"),
        "total_rounds",
        *driver_columns("dnfs"),
        verdict_expr("reliability_verdict"),
        *driver_columns("avg_pit"),
        verdict_expr("pit_verdict"),
        *driver_columns("sprint_wins"),
        *driver_columns("sprint_points"),
        "sprint_rounds",
        verdict_expr("sprint_race_verdict"),
        *driver_columns("sprint_quali_wins"),
        verdict_expr("sprint_quali_verdict"),
    )
