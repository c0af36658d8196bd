"""Driver, constructor and race dimension tables, and dimension lookups."""

from pyspark.sql import DataFrame

from stablemate.joins import skew_aware_join
from stablemate.keys import RACE, SERIES_KEY

FINISHED = "finished"
RACE_LABEL_COLUMNS = ["round_label", "locality"]


def drivers(qualifying: DataFrame) -> DataFrame:
    """Return distinct drivers per series. A code or name change yields multiple rows, which the uniqueness check flags."""
    valid_entries = qualifying.filter("driver_id IS NOT NULL")
    return valid_entries.selectExpr(
        *SERIES_KEY, "driver_id", "driver_code", "driver_name"
    ).distinct()


def constructors(qualifying: DataFrame) -> DataFrame:
    """Return distinct constructors per series. A renamed team has one row per name, which the uniqueness check flags."""
    valid_entries = qualifying.filter("constructor_id IS NOT NULL")
    return valid_entries.selectExpr(
        *SERIES_KEY, "constructor_id", "constructor_name"
    ).distinct()


def races(schedule: DataFrame) -> DataFrame:
    """Planned races with a label such as ``R01 Northport``, which sorts in calendar order."""
    label_expr = (
        "concat('R', lpad(string(round), 2, '0'), ' ', locality) AS round_label"
    )
    return schedule.selectExpr(
        *RACE,
        "race_name",
        "locality",
        "country",
        "circuit_name",
        "race_date",
        label_expr,
    )


def with_race_labels(df: DataFrame, races_df: DataFrame) -> DataFrame:
    """Add each race's label and locality, or nulls for races missing from the schedule.

    There is no broadcast hint because the schedule grows with the number of series. Spark eliminates
    the join from plans that use neither column.
    """
    return skew_aware_join(
        df, races_df.selectExpr(*RACE, *RACE_LABEL_COLUMNS), RACE, "left"
    )


def with_dnf_category(results: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add ``dnf_category``, defaulting to finished for unmapped statuses."""
    category_expr = f"coalesce(category, '{FINISHED}') AS dnf_category"
    return results.join(statuses, "status", "left").selectExpr(
        *results.columns, category_expr
    )
