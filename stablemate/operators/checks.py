"""Data quality checks on the models. Failures are reported per series, so one series cannot block the rest."""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from stablemate.keys import SERIES_KEY
from stablemate.operators.relational import aggregate, literal_rows, union_all

CHECK_KEY = ["model", "column_name", "rule"]


class Check(NamedTuple):
    model: str
    column_name: str
    rule: str


# Non-nullable columns, and keys that must be unique within a series.
REQUIRED_COLUMNS = {
    "stg_qualifying": ("season", "round", "driver_id"),
    "stg_results": ("driver_id",),
    "stg_sprint_results": ("season", "round", "driver_id"),
    "stg_driver_standings": ("driver_id",),
    "stg_laps": ("lap_number", "driver_id"),
    "dim_drivers": ("driver_id",),
    "dim_constructors": ("constructor_id",),
    "dim_dnf_status": ("status",),
    "mart_qualifying_h2h": ("season", "constructor_id"),
    "mart_race_h2h": ("season",),
    "mart_sprint_h2h": ("season", "constructor_id"),
    "mart_pit_stop_h2h": ("season", "constructor_id"),
    "mart_points_trajectory": ("driver_id",),
    "mart_lap_pace": ("season", "driver_id"),
    "mart_lap_pace_summary": ("season", "driver_id"),
    "mart_season_summary": ("season", "constructor_id"),
    "mart_season_narrative": (
        "season",
        "constructor_id",
        "driver_1_code",
        "driver_2_code",
    ),
}
UNIQUE_COLUMNS = {
    "dim_drivers": "driver_id",
    "dim_constructors": "constructor_id",
    "dim_dnf_status": "status",
}

NOT_NULL_CHECKS = tuple(
    Check(model, column, "not_null")
    for model, columns in REQUIRED_COLUMNS.items()
    for column in columns
)
UNIQUE_CHECKS = tuple(
    Check(model, column, "unique") for model, column in UNIQUE_COLUMNS.items()
)
ALL_CHECKS = (*NOT_NULL_CHECKS, *UNIQUE_CHECKS)


def failures(
    models: Mapping[str, DataFrame], checks: Collection[Check] = ALL_CHECKS
) -> DataFrame:
    """Return one row per failed check and series, with the number of null rows or duplicated values.

    ``series_id`` is null for models shared by all series. All not-null checks on a model run in a single scan.
    """
    required_columns: dict[str, list[str]] = {}
    for check in checks:
        if check.rule == "not_null":
            required_columns.setdefault(check.model, []).append(check.column_name)
    violations = [
        _find_nulls(models[model], model, columns)
        for model, columns in required_columns.items()
    ]
    violations += [
        _find_duplicates(models[check.model], check)
        for check in checks
        if check.rule == "unique"
    ]
    return aggregate(
        union_all(violations), [*CHECK_KEY, *SERIES_KEY], "count(*) AS failures"
    )


def report(failures_df: DataFrame, checks: Collection[Check] = ALL_CHECKS) -> DataFrame:
    """Return one summary row per check, with zero counts for checks that passed."""
    checks_df = literal_rows(failures_df.sparkSession, checks, *CHECK_KEY).selectExpr(
        "*", "0L AS failures"
    )
    return aggregate(
        union_all([checks_df, failures_df]),
        CHECK_KEY,
        "sum(failures) AS failures",
        "count(series_id) AS failing_series",
    )


def passed(check_results: DataFrame) -> bool:
    """Return whether the output of :func:`failures` or :func:`report` contains no failures."""
    return check_results.filter("failures > 0").isEmpty()


def failed_checks_by_series(failures_df: DataFrame, series: DataFrame) -> DataFrame:
    """Count the failed checks for each of ``series``, including failures on models shared by all series."""
    shared_count = failures_df.filter("series_id IS NULL").count()
    series_counts = aggregate(failures_df, SERIES_KEY, "count(*) AS own")
    return series.join(series_counts, SERIES_KEY, "left").selectExpr(
        *SERIES_KEY, f"int(coalesce(own, 0) + {shared_count}) AS failed_checks"
    )


def _find_nulls(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    null_columns = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in columns
    )
    violations = _with_series_id(df).filter(
        " OR ".join(f"{column} IS NULL" for column in columns)
    )
    return violations.selectExpr(
        f"'{model}' AS model",
        f"explode(array_compact(array({null_columns}))) AS column_name",
        "'not_null' AS rule",
        *SERIES_KEY,
    )


def _find_duplicates(df: DataFrame, check: Check) -> DataFrame:
    non_null_df = _with_series_id(df).filter(f"{check.column_name} IS NOT NULL")
    duplicates = aggregate(
        non_null_df, [*SERIES_KEY, check.column_name], "count(*) AS copies"
    ).filter("copies > 1")
    return duplicates.selectExpr(
        *(f"'{value}' AS {name}" for name, value in check._asdict().items()),
        *SERIES_KEY,
    )


def _with_series_id(df: DataFrame) -> DataFrame:
    return (
        df
        if "series_id" in df.columns
        else df.selectExpr("*", "bigint(NULL) AS series_id")
    )
