"""Relational helpers that stay distributed under heavy key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from stablemate.joins import join_null_safe, skew_aware_join
from stablemate.sources.scratch import transfer_ownership, materialize

# Window frames.
FULL_PARTITION_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute aggregates given as SQL expressions."""
    return df.groupBy(*keys).agg(*map(expr, agg_exprs))


def over(keys: Sequence[str], order: str = "") -> str:
    """Build an ``OVER`` clause. ``order`` may end with a frame; the default covers preceding rows and peers."""
    order_clause = f" ORDER BY {order}" if order else ""
    return f"OVER (PARTITION BY {', '.join(keys)}{order_clause})"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_per_key(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Count rows per key in a single shuffle, with one column per table. Includes keys present in any table."""
    tagged = union_all(
        df.selectExpr(*keys, f"true AS {name}") for name, df in tables.items()
    )
    return aggregate(tagged, keys, *(f"count({name}) AS {name}" for name in tables))


def literal_rows(
    spark: SparkSession, rows: Iterable[tuple[str | int, ...]], *columns: str
) -> DataFrame:
    """Build a DataFrame from string and integer literals, planned as a constant ``VALUES`` relation."""
    return spark.sql(
        "VALUES " + ", ".join(f"({', '.join(map(repr, row))})" for row in rows)
    ).toDF(*columns)


def first_per_key(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Return the first row per key by ascending ``order`` columns, and drop those columns.

    Aggregating removes duplicates map-side, before the shuffle. Null keys are retained. The filter drops no rows:
    it keeps the exchange identical in plan branches that need only the keys, so Spark can reuse it.
    """
    values = ", ".join(column for column in df.columns if column not in (*keys, *order))
    first_rows = aggregate(
        df, keys, f"min_by(struct({values}), struct({', '.join(order)})) AS _row"
    )
    return first_rows.filter("_row IS NOT NULL").selectExpr(*keys, "_row.*")


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return the row with the highest ``version`` for each key. Null keys are retained."""
    values = ", ".join(column for column in df.columns if column not in keys)
    return aggregate(
        df, keys, f"max_by(struct({values}), {version}) AS _row"
    ).selectExpr(*keys, "_row.*")


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, alias: str, bucket_bits: int
) -> DataFrame:
    """Compute the exact median of a non-null integer column per group, averaging the middle two for an even count.

    The first pass builds a distributed histogram with buckets of width ``2 ** bucket_bits``. The second counts
    individual values in the median buckets only. The rows ranked in one task are therefore bounded by the value
    range rather than the group size.
    """

    def filter_to_median(
        counts: DataFrame, order: str, offset: str, total: str
    ) -> DataFrame:
        cumulative_count = (
            f"{offset} + sum(_count) {over(keys, f'{order} ROWS UNBOUNDED PRECEDING')}"
        )
        ranked = counts.selectExpr(
            "*", f"{cumulative_count} AS _through", f"{total} AS _all"
        )
        return ranked.filter("2 * _through >= _all AND 2 * (_through - _count) <= _all")

    bucket = f"shiftright({column}, {bucket_bits})"
    histogram = aggregate(
        df.selectExpr(*keys, f"{bucket} AS _bucket"),
        [*keys, "_bucket"],
        "count(*) AS _count",
    )
    median_buckets = aggregate(
        filter_to_median(
            histogram,
            "_bucket",
            "0",
            f"sum(_count) {over(keys, f'_bucket {FULL_PARTITION_FRAME}')}",
        ),
        keys,
        "min(_bucket) AS _low",
        "max(_bucket) AS _high",
        "min(_through - _count) AS _below",
        "max(_all) AS _total",
    )
    candidates = skew_aware_join(df, median_buckets, keys).filter(
        f"{bucket} IN (_low, _high)"
    )
    value_counts = aggregate(
        candidates, [*keys, column, "_below", "_total"], "count(*) AS _count"
    )
    return aggregate(
        filter_to_median(value_counts, column, "_below", "_total"),
        keys,
        f"avg({column}) AS {alias}",
    )


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    alias: str,
    data_type: str = "int",
) -> DataFrame:
    """Add a 1-based row number within each group, like ``row_number``, cast to ``int`` or ``bigint``."""
    numbered = add_running_total(df, keys, order, "1", alias)
    return transfer_ownership(
        numbered, numbered.withColumn(alias, col(alias).cast(data_type))
    )


def add_running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, alias: str
) -> DataFrame:
    """Add a per-group running total of a non-null value without moving an entire group to one task.

    Rows are range-partitioned. Each partition computes a local running total and adds the group's total from earlier
    partitions. Range boundaries are sampled, so the partitions are materialized once to keep them stable.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    )
    partition_key = [*keys, "_slice"]
    offset = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_slice")) - col(
        "_size"
    )
    offsets = aggregate(partitioned, partition_key, f"sum({value}) AS _size").select(
        *partition_key, offset.alias("_before")
    )
    running_window = (
        Window.partitionBy(*partition_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = partitioned.withColumn(
        "_within", F.sum(expr(value)).over(running_window)
    )
    totals = join_null_safe(local_totals, offsets, partition_key, "inner").selectExpr(
        *df.columns, f"_before + _within AS {alias}"
    )
    return transfer_ownership(partitioned, totals)
