"""Audits of the loaded feeds: what is missing, what was corrected and what does not add up."""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from stablemate.functions.exact import to_exact_decimal
from stablemate.keys import RACE, SEASON_KEY, DRIVER_RACE_KEY
from stablemate.operators import loads, staging
from stablemate.operators.relational import (
    FULL_PARTITION_FRAME,
    aggregate,
    over,
    union_all,
)
from stablemate.sources.schemas import RACE_FEEDS

# What counts as a correction of a result, by its name in the audit.
CORRECTABLE_COLUMNS = {
    "finish": "finish_position",
    "points": "points",
    "status": "status",
}


def feed_coverage(race_feeds: DataFrame, schedule: DataFrame, today: date) -> DataFrame:
    """Per planned or loaded race, the feeds that it has and those that were due before ``today``."""
    loaded = aggregate(
        loads.count_entries(race_feeds),
        RACE,
        f"max({loads.USABLE_INGESTED_AT}) AS last_loaded_at",
        *(f"any(feed = '{feed}' AND entries > 0) AS has_{feed}" for feed in RACE_FEEDS),
    ).filter("last_loaded_at IS NOT NULL")
    planned = schedule.filter("round IS NOT NULL").selectExpr(
        *RACE, "race_date", "is_sprint_round"
    )

    def is_missing(feed: str) -> str:
        held = "is_sprint_round" if feed == "sprint_results" else "true"
        return f"race_date < DATE '{today}' AND {held} AND has_{feed} IS NOT TRUE"

    def feeds_where(conditions: dict[str, str]) -> str:
        names = ", ".join(
            f"if({condition}, '{feed}', NULL)" for feed, condition in conditions.items()
        )
        return f"array_compact(array({names}))"

    return planned.join(loaded, RACE, "full").selectExpr(
        *RACE,
        "is_sprint_round IS NOT NULL AS scheduled",
        "race_date",
        feeds_where({feed: f"has_{feed}" for feed in RACE_FEEDS}) + " AS loaded_feeds",
        feeds_where({feed: is_missing(feed) for feed in RACE_FEEDS})
        + " AS missing_feeds",
        "last_loaded_at",
    )


def result_corrections(raw_results: DataFrame) -> DataFrame:
    """Whom a race's newest result load ``added``, ``removed`` or ``changed`` against the one before."""
    newest_first = over(RACE, f"_ingested_at DESC {FULL_PARTITION_FRAME}")
    history = loads.usable_loads(raw_results).selectExpr(
        "*",
        f"first(_ingested_at) {newest_first} AS new_loaded_at",
        f"nth_value(_ingested_at, 2) {newest_first} AS old_loaded_at",
    )
    times = ["old_loaded_at", "new_loaded_at"]
    compared = history.filter("_ingested_at >= old_loaded_at").selectExpr(
        "*", "if(_ingested_at = new_loaded_at, 'new', 'old') AS age"
    )
    entries = staging.stage_results_per_load(
        loads.filter_to_loads(raw_results, compared), [*RACE, *times, "age"]
    )
    result = f"struct({', '.join(CORRECTABLE_COLUMNS.values())})"
    versions = aggregate(
        entries.filter("driver_id IS NOT NULL"),
        [*DRIVER_RACE_KEY, *times],
        *(f"max(if(age = '{age}', {result}, NULL)) AS {age}" for age in ("old", "new")),
    )
    return versions.filter("NOT old <=> new").selectExpr(
        *DRIVER_RACE_KEY,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        *(
            f"{age}.{column} AS {age}_{name}"
            for name, column in CORRECTABLE_COLUMNS.items()
            for age in ("old", "new")
        ),
        *times,
    )


def unmapped_statuses(
    results: DataFrame, sprint_results: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Statuses that the lookup lacks, with the mapped one, if any, that differs only in case or outer spaces."""
    entries = union_all(
        rows.selectExpr("series_id", "status", f"{is_sprint} AS is_sprint")
        for rows, is_sprint in ((results, False), (sprint_results, True))
    )
    counts = aggregate(
        entries.filter("status IS NOT NULL"),
        ["status"],
        "count_if(NOT is_sprint) AS race_entries",
        "count_if(is_sprint) AS sprint_entries",
        "count(DISTINCT series_id) AS series_count",
    )
    # An anti join would be pushed below the count, where most rows have one status.
    mapped = statuses.selectExpr("status", "true AS is_mapped")
    unmapped = (
        counts.join(mapped, "status", "left")
        .filter("is_mapped IS NULL")
        .drop("is_mapped")
    )
    folded = (
        f"translate(trim(status), '{ascii_uppercase}', '{ascii_lowercase}') AS folded"
    )
    spellings = aggregate(
        statuses.selectExpr("status", folded), ["folded"], "min(status) AS near_match"
    )
    return (
        unmapped.selectExpr("*", folded)
        .join(spellings, "folded", "left")
        .drop("folded")
    )


def standings_reconciliation(
    standings: DataFrame, results: DataFrame, sprint_results: DataFrame
) -> DataFrame:
    """Each official total beside the race and sprint points earned up to it.

    Standings and earnings share one timeline per driver and season, so a running sum does the work of
    a join on "this or any earlier race".
    """
    timeline = union_all(
        [
            standings.selectExpr(
                *DRIVER_RACE_KEY,
                "true AS is_standing",
                "cumulative_points AS official_points",
            ),
            results.selectExpr(
                *DRIVER_RACE_KEY, f"{to_exact_decimal('points')} AS race"
            ),
            sprint_results.selectExpr(
                *DRIVER_RACE_KEY, f"{to_exact_decimal('points')} AS sprint"
            ),
        ]
    ).filter("driver_id IS NOT NULL")
    so_far = over([*SEASON_KEY, "driver_id"], "round")
    earned = timeline.selectExpr(
        "*",
        *(
            f"{to_exact_decimal(f'coalesce(sum({kind}) {so_far}, 0)')} AS {kind}_total"
            for kind in ("race", "sprint")
        ),
    )
    compared = earned.filter("is_standing").selectExpr(
        *DRIVER_RACE_KEY,
        "official_points",
        "double(race_total) AS race_points",
        "double(sprint_total) AS sprint_points",
        f"double(round({to_exact_decimal('official_points')} - race_total - sprint_total, 3)) AS difference",
    )
    return compared.selectExpr("*", "difference <=> 0 AS agrees")
