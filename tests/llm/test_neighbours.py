import math

import numpy as np
import pytest

from stablemate.llm import queries
from stablemate.llm.forest import RandomProjectionForest
from stablemate.llm.neighbours import find_nearest_neighbours
from tests.llm.support import table, add_conflicting_columns
from tests.support.compare import rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(result, vectors_df, query_ids):
    """Return recall@10 against a brute-force search, after asserting that scores are exact and sorted."""
    ids, points = zip(*rows(vectors_df, "vec_id", "embedding"), strict=True)
    points = np.array(points, np.float64)
    result_rows = rows(result)
    hits = 0
    for query_id in query_ids:
        distances = dict(
            zip(
                ids,
                np.sqrt(((points - points[ids.index(query_id)]) ** 2).sum(axis=1)),
                strict=True,
            )
        )
        del distances[query_id]
        neighbours = [row[1:] for row in result_rows if row[0] == query_id]
        assert [rank for rank, _, _ in neighbours] == list(range(1, 11))
        assert [score for _, _, score in neighbours] == pytest.approx(
            sorted(distances[vec_id] for _, vec_id, _ in neighbours), rel=1e-14
        )
        hits += len(
            {vec_id for _, vec_id, _ in neighbours}
            & set(sorted(distances, key=distances.get)[:10])
        )
    return hits / (10 * len(query_ids))


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors_df = queries.read_table(spark, data_dir, "embeddings")
    query_ids = [
        vec_id for (vec_id,) in rows(vectors_df, "vec_id") if vec_id % 100 == 0
    ]
    assert (
        compute_recall(
            queries.nearest_embeddings(spark, data_dir), vectors_df, query_ids
        )
        >= 0.9
    )


def test_recall_across_multiple_shards_and_blocks(spark):
    vectors_df = table(
        spark,
        VECTOR_SCHEMA,
        enumerate(np.random.default_rng(0).normal(size=(9_000, 24)).tolist()),
    )
    result = find_nearest_neighbours(
        vectors_df.filter("vec_id < 3100"),
        vectors_df,
        trees=8,
        values_per_shard=3_000 * 24,
    ).toArrow()
    assert result.num_rows == 31_000
    assert compute_recall(result, vectors_df, range(0, 3_100, 31)) >= 0.95


def test_forest_search_reaches_all_rows_but_needs_few_candidates_on_clustered_data():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(200, 32)).repeat(40, axis=0) + rng.normal(
        0, 0.1, (8_000, 32)
    )
    forest = RandomProjectionForest(points, 8, 32, rng)
    assert (
        np.bincount(np.concatenate(list(forest.leaves_near(points[0])))).tolist()
        == [8] * 8_000
    )
    n_leaves = forest.leaves_for_recall(0.97, 10, np.arange(0, 8_000, 250))
    assert len(forest.candidates(points[0], n_leaves)) < 400


def test_duplicate_vectors_break_ties_by_smallest_id(spark):
    points = np.random.default_rng(2).normal(size=(3_000, 4))
    points[::3] = 1
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(points.tolist()))
    result = find_nearest_neighbours(
        vectors_df.filter("vec_id = 6"), vectors_df, k=4, values_per_shard=4_000
    )
    assert rows(result) == [(6, 1, 0, 0), (6, 2, 3, 0), (6, 3, 9, 0), (6, 4, 12, 0)]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    edge_cases = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (2, [9.0, 9.0]),
        (3, [1.0, 5.0]),
        (None, [1.0, 0.0]),
    ]
    edge_cases += [
        (4, [1.0] * 5_000),
        (5, [1.0] * 4_999 + [3.0]),
        (6, [7.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = add_conflicting_columns(
        table(spark, VECTOR_SCHEMA, edge_cases), "score", "shard"
    )
    assert rows(find_nearest_neighbours(vectors_df, vectors_df)) == [
        (1, 1, 2, 5),
        (1, 2, 3, 5),
        (2, 1, 3, math.sqrt(10)),
        (2, 2, 1, 5),
        (3, 1, 2, math.sqrt(10)),
        (3, 2, 1, 5),
        (4, 1, 5, 2),
        (5, 1, 4, 2),
    ]


def test_empty_queries_or_corpus_returns_no_rows(spark):
    vectors_df = table(spark, VECTOR_SCHEMA, [(1, [1.0])])
    empty_df = table(spark, VECTOR_SCHEMA, [])
    assert (
        find_nearest_neighbours(vectors_df, empty_df).collect()
        == find_nearest_neighbours(empty_df, vectors_df).collect()
        == []
    )
