"""Report overview datasets: selector options, the summary card and the per-round table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from stablemate.functions.sides import render_for_both_sides
from stablemate.keys import HEAD_TO_HEAD_KEY, PAIRING_KEY, SEASON_KEY, SERIES_KEY
from stablemate.operators.dimensions import with_race_labels
from stablemate.operators.relational import aggregate, add_row_number, union_all
from stablemate.operators.season import VERDICT_CONDITIONS
from stablemate.operators.teammates import filter_pairs_with_codes


def selector_options(qualifying_h2h: DataFrame, race_h2h: DataFrame) -> DataFrame:
    """Build cascading selector options: seasons per series (newest first), teams per season and pairings per team."""

    def option_struct(level: str, team: str, value: str, label: str) -> str:
        return f"struct('{level}' AS option_level, {team} AS team, {value} AS option_value, {label} AS option_label)"

    season_option = option_struct(
        "season", "string(NULL)", "string(season)", "string(season)"
    )
    team_option = option_struct(
        "constructor", "constructor_id", "constructor_id", "constructor_name"
    )
    pairing_option = option_struct(
        "pairing",
        "constructor_id",
        "concat(driver_1_code, '|', driver_2_code)",
        "concat(driver_1_code, ' vs ', driver_2_code)",
    )
    options = qualifying_h2h.selectExpr(
        *SEASON_KEY, f"inline(array({season_option}, {team_option}))"
    ).unionByName(
        filter_pairs_with_codes(race_h2h).selectExpr(
            *SEASON_KEY, f"inline(array({pairing_option}))"
        )
    )
    scoped_options = options.distinct().selectExpr(
        "*",
        "if(option_level = 'season', NULL, season) AS under_season",
        "if(option_level = 'pairing', team, NULL) AS under_team",
    )
    order_by = [
        desc("season"),
        asc_nulls_last("option_label"),
        asc_nulls_last("option_value"),
    ]
    numbered = add_row_number(
        scoped_options,
        [*SERIES_KEY, "option_level", "under_season", "under_team"],
        order_by,
        "option_order",
    )
    return numbered.selectExpr(
        "option_level",
        *SEASON_KEY,
        "team AS constructor_id",
        "option_value",
        "option_label",
        "option_order",
    )


def get_available_rounds(race_h2h: DataFrame) -> DataFrame:
    """Return the rounds that can be selected for each pairing's lap chart."""
    return (
        filter_pairs_with_codes(race_h2h)
        .selectExpr(*PAIRING_KEY, "round", "round_label")
        .distinct()
    )


def pairing_rounds(
    qualifying_h2h: DataFrame,
    sprint_h2h: DataFrame,
    race_h2h: DataFrame,
    races: DataFrame,
) -> DataFrame:
    """Combine qualifying, sprint and race results into one row per round in which two teammates shared a session.

    The three marts are unioned and aggregated once to avoid two full outer joins.
    """
    race_metrics = render_for_both_sides(
        "driver_",
        grid="driver_{n}_grid",
        finish="driver_{n}_finish",
        points="driver_{n}_points",
    )
    sessions = {
        "qualified": (qualifying_h2h, ["gap_ms", "faster_driver_code"]),
        "sprinted": (
            sprint_h2h,
            [
                "sprint_winner_code",
                *render_for_both_sides(sprint_finish="driver_{n}_finish"),
            ],
        ),
        "raced": (race_h2h, ["race_winner_code", *race_metrics]),
    }
    unioned = union_all(
        filter_pairs_with_codes(mart).selectExpr(
            *HEAD_TO_HEAD_KEY, f"'{session}' AS session", *metrics
        )
        for session, (mart, metrics) in sessions.items()
    )
    metrics = [
        column
        for column in unioned.columns
        if column not in (*HEAD_TO_HEAD_KEY, "session")
    ]
    rounds = aggregate(
        unioned,
        HEAD_TO_HEAD_KEY,
        *(f"any(session = '{session}') AS {session}" for session in sessions),
        *(f"max({metric}) AS {metric}" for metric in metrics),
    )
    return with_race_labels(rounds, races).selectExpr(
        *HEAD_TO_HEAD_KEY, "round_label", *sessions, *metrics
    )


def narrative_card(season_summary: DataFrame, narratives: DataFrame) -> DataFrame:
    """Join each pairing's verdicts to its current narrative. Sprint verdicts are null if it had no sprints."""
    verdict_exprs = [
        (
            f"if(sprint_rounds > 0, {name}, NULL) AS {name}"
            if name.startswith("sprint")
            else name
        )
        for name in VERDICT_CONDITIONS
    ]
    cards = filter_pairs_with_codes(season_summary).join(
        narratives.selectExpr("*", "true AS found"), PAIRING_KEY, "left"
    )
    narrative_exprs = (
        "found IS NOT NULL AS has_narrative",
        "narrative_text",
        "model_id",
        "generated_at",
    )
    return cards.selectExpr(
        *PAIRING_KEY, "total_rounds", *verdict_exprs, *narrative_exprs
    )
