"""Pack many small rows into one row of parallel arrays, so shared columns are shuffled and sorted only once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct


def collect_arrays(df: DataFrame, lists: Sequence[str]) -> DataFrame:
    """Collect the ``lists`` columns into arrays, grouping by all other columns. Each group must be small."""
    group_columns = [column for column in df.columns if column not in lists]
    grouped_df = df.groupBy(*group_columns).agg(
        collect_list(struct(*lists)).alias("_rows")
    )
    return grouped_df.selectExpr(
        *(
            f"_rows.{column} AS {column}" if column in lists else column
            for column in df.columns
        )
    )


def explode_arrays(df: DataFrame, lists: Sequence[str]) -> DataFrame:
    """Explode the ``lists`` columns into one row per array index. The arrays must have equal length."""
    other_columns = [column for column in df.columns if column not in lists]
    array_columns_sql = ", ".join(lists)
    return df.selectExpr(
        *other_columns,
        f"inline(arrays_zip({array_columns_sql})) AS ({array_columns_sql})",
    ).selectExpr(*df.columns)


def take_indices(df: DataFrame, lists: Sequence[str], indices: str) -> DataFrame:
    """Keep the elements at the zero-based ``indices`` in each ``lists`` column, or all if ``indices`` is null."""
    take_exprs = {
        name: f"if(_places IS NULL, {name}, transform(_places, at -> {name}[at])) AS {name}"
        for name in lists
    }
    return df.selectExpr("*", f"{indices} AS _places").selectExpr(
        *(take_exprs.get(name, name) for name in df.columns)
    )


def indices_where(values: str, condition: str) -> str:
    """Return the indices of a non-empty array that satisfy ``condition``, which refers to the index as ``at``."""
    return f"filter(sequence(0, array_size({values}) - 1), at -> {condition})"
