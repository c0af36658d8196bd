"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from stablemate.sources.scratch import materialize

ARROW_BATCH_BYTES = 1 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size() -> None:
    """Limit Arrow batches sent to Python workers to about 1 MB, unless the session already sets a limit.

    Tasks process a whole batch at once and need tens of times its size in memory. A batch's output should also fit in
    the socket send buffer, so that a worker does not block on writes while its input backs up. The limit does not
    affect results.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_SETTING, None) is None:
        conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared checkpoint directory and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def row_key(id_column: str = "doc_id", content_column: str = "text") -> Column:
    """Build a composite key of id and content hash that distinguishes rows even if ids are null or duplicated.

    The key sorts by ``id``, nulls first, then by ``content``. Rows with the same id and content have the same key,
    and therefore the same results.
    """
    return struct(col(id_column).alias("id"), xxhash64(content_column).alias("content"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_derived_columns(
    df: DataFrame,
    value: Column,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add or replace several columns derived from an expensive expression that is evaluated once per row."""
    temp_col = unique_column_name(df, "_value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(build_columns(col(temp_col))))
        .drop(temp_col)
    )


def with_joined_columns(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` on its ``key`` column, which must be unique, and derive columns from the matching row.

    ``build_columns`` receives the matching row as a struct, or null if there is no match. Both sides of the join read
    directly from a shuffle, so adaptive query execution can split a skewed key.
    """
    key_col = unique_column_name(df, "_key")
    row_col = unique_column_name(df, "_fact")
    struct_df = lookup_df.select(struct("*").alias(row_col))
    joined_df = df.withColumn(key_col, join_key).join(
        struct_df, _hash_prefixed_equals(col(key_col), col(row_col)["key"]), "left"
    )
    return joined_df.withColumns(dict(build_columns(col(row_col)))).drop(
        key_col, row_col
    )


def _hash_prefixed_equals(left: Column, right: Column) -> Column:
    """Build an equi-join condition that compares hashes first.

    The hash sorts faster than a struct and does not match any upstream partitioning.
    """
    return (xxhash64(left) == xxhash64(right)) & (left == right)
