"""Join helpers that let Spark split skewed partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on a coarse-grained key, such as a race or session, that may be skewed in ``df``.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle
    and no downstream step relies on the join's output partitioning. An input just aggregated by the join key
    breaks the first condition, and grouping the result by a finer key breaks the second. Adding a temporary
    hash of the key to the join keys restores both. A small table is still broadcast.
    """

    def add_key_hash(side_df: DataFrame) -> DataFrame:
        return side_df.selectExpr("*", f"xxhash64({', '.join(keys)}) AS _tag")

    return (
        add_key_hash(df)
        .join(add_key_hash(lookup_df), [*keys, "_tag"], how)
        .drop("_tag")
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe equality, so null keys match each other."""

    def pack_keys(side_df: DataFrame) -> DataFrame:
        return side_df.selectExpr(f"struct({', '.join(keys)}) AS _key", "*").drop(*keys)

    return (
        pack_keys(left_df)
        .join(pack_keys(right_df), "_key", how)
        .selectExpr("_key.*", "*")
        .drop("_key")
    )
