"""Document fingerprints as bottom-k sketches: the k smallest hashes of a text's distinct word shingles.

A sketch is an ascending ``array<long>``. With fewer than k values it holds the whole set and every metric is exact.
Otherwise it is a uniform sample, coordinated across texts, so sketches can be compared and merged (Broder, "On the
Resemblance and Containment of Documents", 1997; Beyer et al., "On Synopses for Distinct-Value Estimation", 2007).
Only sketch construction runs in Python. Use the same ``k`` throughout.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    lit,
    lower,
    lpad,
    pmod,
    row_number,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from stablemate.llm.arrays import to_list_array, local_indices
from stablemate.llm.frames import limit_arrow_batch_size, unique_column_name
from stablemate.llm.words import SHINGLE_WORDS, shingle_sets

SKETCH_SIZE = 128


def build_sketch(
    text: Column, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> Column:
    """Build a bottom-k sketch of a text's ``width``-word shingles, with A-Z lower-cased.

    A text with fewer than ``width`` words forms a single shingle. A null, empty or blank text has an empty sketch.
    The sketch depends only on the text, so identical texts have identical sketches.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    limit_arrow_batch_size()

    @arrow_udf("array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        shingles, sizes = shingle_sets(texts, width)
        return to_list_array(shingles[local_indices(sizes) < k], np.minimum(sizes, k))

    return sketch(text)


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``sketch`` and ``distinct_shingles`` columns computed from ``text``. The count is 0 if there are no words.

    Rows are processed independently, so null ids, duplicates and empty input need no special handling.
    """
    sketched_df = docs.withColumn("sketch", build_sketch(col("text"), k, width))
    return sketched_df.withColumn(
        "distinct_shingles", estimate_distinct_count(col("sketch"), k)
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their sets.

    Merging the sketches of chunks that overlap by ``width - 1`` words gives the sketch of the full text.
    """
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by ``keys`` and merge the ``sketch`` column, for example over a book's chapters or a source's documents.

    Hashes are deduplicated and ranked within hash buckets first, so that a group's final task receives a bounded
    number of them regardless of the group's size. Null is a valid grouping key and a null sketch is treated as empty.
    """
    hash_col = unique_column_name(df, "_value")
    hashes_df = df.select(*keys, explode_outer("sketch").alias(hash_col)).distinct()
    for num_buckets in (1024, 1):
        rank = row_number().over(
            Window.partitionBy(*keys, pmod(hash_col, lit(num_buckets))).orderBy(
                hash_col
            )
        )
        hashes_df = hashes_df.withColumn(f"{hash_col}_rank", rank).filter(
            col(f"{hash_col}_rank") <= k
        )
    return hashes_df.groupBy(*keys).agg(
        sort_array(collect_list(hash_col)).alias("sketch")
    )


def estimate_distinct_count(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count from the fraction of the hash range that the k smallest hashes cover."""
    range_fraction = (get(sketch, k - 1).cast("double") + 2.0**63 + 1) / 2.0**64
    return coalesce((k - 1) / range_fraction, array_size(sketch).cast("double"))


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two sets from their sketches. Return 1 if both are empty."""
    overlap = size(array_intersect(left, right))
    union_size = (
        _count_comparable_hashes(left, right, k)
        + _count_comparable_hashes(right, left, k)
        - overlap
    )
    return coalesce(try_divide(overlap, union_size), when(left == right, 1.0))


def estimate_containment(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the ``left`` set that is contained in the ``right`` set, from their sketches.

    Returns 1 if the left set is empty, and null if it is too small relative to the right set to give an estimate.
    """
    overlap = size(array_intersect(left, right))
    return when(size(left) == 0, 1.0).otherwise(
        try_divide(overlap, _count_comparable_hashes(left, right, k))
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def _count_comparable_hashes(left: Column, right: Column, k: int) -> Column:
    """Count the hashes in ``left`` that fall within the hash range fully covered by ``right``."""
    return size(
        F.filter(left, lambda value: coalesce(value <= get(right, k - 1), lit(True)))
    )
