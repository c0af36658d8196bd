"""Approximate nearest neighbour search by Euclidean distance, using one random-projection forest per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so dense regions and heavily duplicated
vectors do not cause skew. Each task handles one (shard, block) pair. It builds the shard's forest, calibrates the
number of leaves to search against brute force to reach the target recall, and reranks each query's candidates by
exact distance. The per-shard results are then merged.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from stablemate.llm.arrays import counts_to_offsets, local_indices, run_lengths
from stablemate.llm.forest import RandomProjectionForest, euclidean_distances

# Vector components per shard or block (bounds task memory), and the number of rows sampled to estimate recall.
VALUES_PER_SHARD = 1 << 20
RECALL_PROBES = 32

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    trees: int = 32,
    leaf_size: int = 64,
    values_per_shard: int = VALUES_PER_SHARD,
    seed: int = 0,
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours per query. Both inputs need ``vec_id`` and ``embedding``.

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, the exact distance in double precision. Ties
    go to the smaller id, and a query never matches its own id. ``recall`` is the approximate fraction of true
    neighbours returned.

    Rows are skipped if the id is null or the vector is null, empty, all zeros, or has a null or non-finite component.
    Only vectors of the same dimension are compared. Duplicate ids on either side count once, at their minimum
    distance. Other columns are ignored. If either input is empty, the result is empty.
    """
    if k < 1 or trees < 1 or not 0 < recall <= 1:
        raise ValueError(
            "k and trees must be positive, and recall above 0 and at most 1"
        )
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    num_blocks = _partition_count(queries, values_per_shard)
    num_shards = _partition_count(vectors, values_per_shard)

    def hash_partition(num_partitions: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")

    def replicate(num_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(num_partitions - 1)))

    def group_by_task(df: DataFrame, shard: Column, block: Column):
        keyed = df.select(
            "*",
            size("vector").alias("length"),
            shard.alias("shard"),
            block.alias("block"),
        )
        return keyed.groupBy("length", "shard", "block")

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not shard.num_rows or not query_block.num_rows:
            return _NEIGHBOUR_SCHEMA.empty_table()
        ids, points = _cap_duplicate_vectors(*_to_numpy(shard), k + 1)
        rng = np.random.default_rng(seed)
        forest = RandomProjectionForest(points, trees, max(leaf_size, 2 * k + 2), rng)
        num_leaves = max(
            trees,
            forest.leaves_for_recall(
                recall, k, rng.permutation(len(ids))[:RECALL_PROBES]
            ),
        )

        results = []
        for query_id, query in zip(*_to_numpy(query_block), strict=True):
            candidates = forest.candidates(query, num_leaves)
            candidates = candidates[ids[candidates] != query_id]
            neighbour_ids, scores = _top_k(
                ids[candidates], euclidean_distances(query, points[candidates]), k
            )
            results.append(
                (np.full(len(neighbour_ids), query_id), neighbour_ids, scores)
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results, strict=True)],
            schema=_NEIGHBOUR_SCHEMA,
        )

    cogrouped = group_by_task(
        vectors, hash_partition(num_shards), replicate(num_blocks)
    ).cogroup(group_by_task(queries, replicate(num_shards), hash_partition(num_blocks)))
    shard_results = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    ).repartition("query_id")
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    merged = shard_results.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    return merged.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("embedding").alias("vector"))
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )


def _partition_count(df: DataFrame, values_per_partition: int) -> int:
    return math.ceil(
        (df.agg(F.sum(size("vector"))).first()[0] or 1) / values_per_partition
    )


def _to_numpy(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(
        table.num_rows, -1
    )


def _cap_duplicate_vectors(
    ids: np.ndarray, points: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows by id and keep the ``max_copies`` smallest ids per distinct vector, since ties go to smaller ids."""
    unique_points, point_indices = np.unique(points, axis=0, return_inverse=True)
    point_indices, ids = np.unique([point_indices, ids], axis=1)
    retained_rows = np.flatnonzero(
        local_indices(np.bincount(point_indices)) < max_copies
    )
    retained_rows = retained_rows[np.argsort(ids[retained_rows], kind="stable")]
    return ids[retained_rows], unique_points[point_indices[retained_rows]]


def _top_k(
    sorted_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` lowest-scoring distinct ids and their scores. Input ids must be in ascending order."""
    group_starts = counts_to_offsets(run_lengths(sorted_ids))[:-1]
    scores = np.minimum.reduceat(scores, group_starts)
    candidates = (
        np.flatnonzero(scores <= np.partition(scores, k - 1)[k - 1])
        if len(scores) > k
        else np.arange(len(scores))
    )
    top_indices = candidates[np.argsort(scores[candidates], kind="stable")[:k]]
    return sorted_ids[group_starts[top_indices]], scores[top_indices]
