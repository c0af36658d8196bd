"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size token blocks.

1. Assign documents to shards by seeded hash, and count the words in each *cell*, a (source, shard) pair.
2. Apportion the mix's blocks among sources by weight, using the highest-quotient rule.
3. Apportion each source's blocks among its cells by size in the same way. Every shard then has an integer quota
   for every source, so it is a representative sample of the mix on its own.
4. Concatenate each cell's documents in seeded order. Fill its quota with full passes over them, followed by one
   contiguous run of blocks from a seeded offset, which truncates at most two documents.

Tokens are words. The shard count grows with the square root of the corpus size. A cell's documents are processed in
a single task, as are a source's cells, so this keeps the growth of both sublinear.
"""

import heapq
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    when,
    xxhash64,
)

from stablemate.joins import join_null_safe
from stablemate.llm.frames import checkpoint_step, unique_column_name
from stablemate.llm.words import WORD_PATTERN, count_words

# Sources should be few enough to weight manually. A higher-cardinality column is rejected as a likely mistake.
MAX_SOURCES = 100_000

Source = str | None


def allocate_sainte_lague(
    weights: Sequence[int | Fraction], num_units: int
) -> list[int]:
    """Allocate each unit to the highest quotient ``weight / (2 * allocated + 1)``, breaking ties by lowest index.

    Each entry's guaranteed minimum is allocated up front, so the running time is independent of ``num_units``.
    """
    total = sum(weights)
    if not total:
        return [0] * len(weights)
    allocated = [
        int((weight * max(2 * num_units - len(weights) - 1, 0) + total) // (2 * total))
        for weight in weights
    ]
    quotients = [
        (-Fraction(weight, 2 * allocated[i] + 1), i) for i, weight in enumerate(weights)
    ]
    heapq.heapify(quotients)
    for _ in range(num_units - sum(allocated)):
        i = quotients[0][1]
        allocated[i] += 1
        heapq.heapreplace(quotients, (-Fraction(weights[i], 2 * allocated[i] + 1), i))
    return allocated


def allocate_capped_targets(
    weights: Sequence[Fraction], caps: Sequence[int], budget: Fraction
) -> list[Fraction]:
    """Split a budget by weight, redistributing any excess until no target exceeds its cap."""
    targets = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    for source in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    ):
        targets[source] = min(
            Fraction(caps[source]), budget * weights[source] / remaining_weight
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float]
) -> dict[Source, float]:
    """Assign weights by cycling through ``pattern``, with sources in code point order and null last."""
    return dict(
        zip(
            (row.source for row in _collect_sources(docs.select("source").distinct())),
            cycle(pattern),
            strict=False,
        )
    )


def plan_mix(
    docs: DataFrame,
    weights: Mapping[Source, float],
    total_share: float = 1.0,
    max_passes: int = 2,
    block_words: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Compute how much of each document to sample for a mix of ``total_share`` times the corpus word count.

    Each ``source`` gets a word target proportional to its weight, capped at ``max_passes`` times its size. Returns
    every row with its ``size`` in words, its source's ``source_size`` and ``target``, its sampled word count
    (``taken``) and its ``shard``. The sample consists of ``copies`` full copies plus one excerpt of ``excerpt_size``
    words at zero-based offset ``excerpt_start``. Results are deterministic regardless of partitioning.

    Null is treated as its own source, and sources without a weight are not sampled. Null and blank texts have size 0
    and no copies. A document longer than the quota yields an excerpt. Duplicate rows and rows with null ids are
    treated as ordinary documents. Ties go to the first source or shard. Empty input returns an empty DataFrame.
    """
    if (
        total_share < 0
        or max_passes < 1
        or block_words < 1
        or any(weight < 0 for weight in weights.values())
    ):
        raise ValueError(
            "weights and total_share must not be negative; max_passes and block_words must be positive"
        )
    num_shards = math.isqrt(docs.count()) // 4 + 1
    doc_hash = xxhash64(lit(seed), "doc_id", "text")
    sharded_docs = docs.withColumns(
        {"size": count_words(col("text")), "shard": pmod(doc_hash, lit(num_shards))}
    )
    cells = checkpoint_step(
        sharded_docs.groupBy("source", "shard").agg(F.sum("size").alias("cell_size"))
    )

    source_quotas = _compute_source_quotas(
        cells, weights, Fraction(str(total_share)), max_passes, block_words
    )
    word_quota = f"least(quota * {block_words}, cell_size * {max_passes})"
    max_start_block = f"(cell_size - rest) DIV {block_words}"
    cell_plans = (
        _compute_cell_quotas(cells, source_quotas, max_passes, block_words)
        .selectExpr(
            "*",
            f"{word_quota} DIV greatest(cell_size, 1) AS passes",
            f"{word_quota} % greatest(cell_size, 1) AS rest",
        )
        .selectExpr(
            "*",
            f"pmod(xxhash64({seed:d}, source, shard), {max_start_block} + 1) * {block_words} AS run_start",
        )
        .selectExpr(
            "struct(source, shard) AS cell",
            "source_size",
            "target",
            "passes",
            "run_start",
            "rest",
        )
    )

    # The window and the join share one shuffle of the documents.
    cell_col, order_col, offset_col, plan_col = (
        unique_column_name(docs, prefix)
        for prefix in ("_cell", "_draw", "_start", "_run")
    )
    cell_window = (
        Window.partitionBy(cell_col)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sharded_docs.withColumns(
            {cell_col: struct("source", "shard"), order_col: doc_hash}
        )
        .withColumn(offset_col, F.sum("size").over(cell_window) - col("size"))
        .join(
            cell_plans.select(struct("*").alias(plan_col)),
            col(cell_col) == col(plan_col)["cell"],
            "left",
        )
        .withColumns(_document_sample_columns(col(offset_col), col(plan_col)))
        .drop(cell_col, order_col, offset_col, plan_col)
    )


def apply_mix(plan: DataFrame) -> DataFrame:
    """Expand the output of :func:`plan_mix` into one row per copy or excerpt, indexed by ``copy``.

    Excerpts preserve the original whitespace between words.
    """
    num_rows = col("copies") + (col("excerpt_size") > 0).cast("long")
    copies = plan.filter(num_rows > 0).withColumn(
        "copy", explode(sequence(lit(0), num_rows - 1))
    )
    spaced_words = regexp_extract_all("text", lit(rf"\s*{WORD_PATTERN}"), 0)
    excerpt = F.slice(
        spaced_words,
        col("excerpt_start").cast("int") + 1,
        col("excerpt_size").cast("int"),
    )
    excerpt = regexp_replace(array_join(excerpt, ""), r"\A\s+", "")
    return copies.withColumn(
        "text", when(col("copy") < col("copies"), col("text")).otherwise(excerpt)
    )


def _collect_sources(sources: DataFrame) -> list:
    rows = sources.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"Cannot mix more than {MAX_SOURCES} sources; group them first"
        )
    return rows


def _compute_source_quotas(
    cells: DataFrame,
    weights: Mapping[Source, float],
    total_share: Fraction,
    max_passes: int,
    block_words: int,
) -> DataFrame:
    """Return each source's size, target and ``blocks`` quota. The quota is null for sources that reach their cap."""
    sources = _collect_sources(
        cells.groupBy("source").agg(F.sum("cell_size").alias("size"))
    )
    source_weights = [Fraction(weights.get(row.source, 0)) for row in sources]
    caps = [row.size * max_passes for row in sources]
    targets = allocate_capped_targets(
        source_weights, caps, total_share * sum(row.size for row in sources)
    )

    uncapped = [i for i in range(len(sources)) if targets[i] < caps[i]]
    num_blocks = round(sum(targets[i] for i in uncapped) / block_words)
    blocks = dict(
        zip(
            uncapped,
            allocate_sainte_lague([source_weights[i] for i in uncapped], num_blocks),
            strict=True,
        )
    )
    quotas = {
        "source": pa.array([row.source for row in sources], pa.string()),
        "source_size": pa.array([row.size for row in sources], pa.int64()),
        "target": pa.array(map(float, targets), pa.float64()),
        "blocks": pa.array(map(blocks.get, range(len(sources))), pa.int64()),
    }
    return cells.sparkSession.createDataFrame(pa.table(quotas))


def _compute_cell_quotas(
    cells: DataFrame, source_quotas: DataFrame, max_passes: int, block_words: int
) -> DataFrame:
    """Return each cell with its source-level totals and its ``quota`` of blocks."""

    def allocate_blocks(source_cells: pa.Table) -> pa.Table:
        source_cells = source_cells.sort_by("shard")
        sizes = source_cells["cell_size"].to_pylist()
        num_blocks = source_cells["blocks"][0].as_py()
        if num_blocks is None:
            quotas = [-(-size * max_passes // block_words) for size in sizes]
        else:
            quotas = allocate_sainte_lague(sizes, num_blocks)
        return source_cells.append_column("quota", pa.array(quotas, pa.int64()))

    schema = "source string, shard long, cell_size long, source_size long, target double, blocks long, quota long"
    by_source = join_null_safe(
        cells, broadcast(source_quotas), ["source"], "inner"
    ).groupBy("source")
    return by_source.applyInArrow(allocate_blocks, schema)


def _document_sample_columns(
    doc_offset: Column, cell_plan: Column
) -> dict[str, Column]:
    """Build the sampling columns for the document that starts at word ``doc_offset`` within its cell."""
    size = col("size")
    overlap_start = greatest(cell_plan["run_start"] - doc_offset, lit(0))
    overlap_size = greatest(
        least(cell_plan["run_start"] + cell_plan["rest"] - doc_offset, size)
        - overlap_start,
        lit(0),
    )
    is_partial = (overlap_size > 0) & (overlap_size < size)
    return {
        "source_size": cell_plan["source_size"],
        "target": cell_plan["target"],
        "taken": cell_plan["passes"] * size + overlap_size,
        "copies": when(
            size > 0, cell_plan["passes"] + (overlap_size == size).cast("long")
        ).otherwise(0),
        "excerpt_start": when(is_partial, overlap_start).otherwise(0),
        "excerpt_size": when(is_partial, overlap_size).otherwise(0),
    }
