import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from stablemate.llm import queries
from stablemate.llm.fingerprints import (
    estimate_containment,
    fingerprint_documents,
    merge,
    merge_sketches,
    estimate_jaccard,
    build_sketch,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    shingles,
    table,
    add_conflicting_columns,
)
from tests.support.compare import rows
from tests.support.plans import plan


def compare_pairs(spark, pairs):
    pairs_df = table(
        spark,
        "n int, one string, other string",
        ((n, *pair) for n, pair in enumerate(pairs)),
    )
    left, right = col("one"), col("other")
    sketches_df = pairs_df.withColumns(
        {"one": build_sketch(left), "other": build_sketch(right)}
    )
    metrics_df = sketches_df.select(
        "n",
        estimate_jaccard(left, right).alias("alike"),
        estimate_containment(left, right).alias("within"),
    )
    return [row[1:] for row in rows(metrics_df)]


@pytest.mark.parametrize(
    ("length", "worst", "bias"), [(100, 1e-12, 1e-12), (3_000, 0.2, 0.015)]
)
def test_similarity_estimates_are_exact_for_short_texts_and_unbiased_for_long_texts(
    spark, length, worst, bias
):
    rng, pairs = random.Random(1), []
    for _ in range(100):
        tokens = prose(rng, length)
        end = rng.randint(length // 2, length)
        start = rng.randint(0, length // 2)
        pairs.append((" ".join(tokens[:end]), " ".join(tokens[start:])))
    shingle_pairs = [(shingles(left), shingles(right)) for left, right in pairs]
    errors = np.array(compare_pairs(spark, pairs)) - [
        (len(a & b) / len(a | b), len(a & b) / len(a)) for a, b in shingle_pairs
    ]
    assert np.abs(errors).max() < worst and np.abs(errors.mean(axis=0)).max() < bias


def test_empty_and_identical_texts_follow_set_semantics(spark):
    pairs = [
        (None, " "),
        ("", "some words"),
        ("some words", None),
        ("Some  WORDS", "some words"),
        ("a b", "b a"),
    ]
    assert compare_pairs(spark, pairs) == [(1, 1), (0, 1), (0, 0), (1, 1), (0, 0)]


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    tokens = prose(random.Random(2), 20_000)
    chunks = [
        ("book", " ".join(tokens[start : start + 54]))
        for start in range(0, len(tokens), 50)
    ] + [(None, "x"), ("void", None)]
    chunk_sketches_df = fingerprint_documents(
        table(spark, "work string, text string", chunks)
    )
    full_texts_df = table(
        spark,
        "work string, text string",
        [("book", " ".join(tokens)), (None, "x"), ("void", "")],
    )
    expected = rows(fingerprint_documents(full_texts_df), "work", "sketch")
    assert rows(merge_sketches(chunk_sketches_df, ["work"])) == expected

    half_sketches = (
        build_sketch(lit(" ".join(half))) for half in (tokens[:9_004], tokens[9_000:])
    )
    assert spark.range(1).select(merge(*half_sketches)).first()[0] == expected[0][1]


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "a " * 9),
        (3, "a " * 9),
        (None, " ".join(prose(random.Random(3), 100_004))),
    ]
    docs_df = add_conflicting_columns(
        table(spark, "doc_id long, text string", edge_cases), "sketch"
    )
    result = fingerprint_documents(docs_df).toArrow()
    assert_conflicting_columns_preserved(result)
    actual = [
        (len(sketch), count)
        for _, sketch, count in rows(result, "doc_id", "sketch", "distinct_shingles")
    ]
    assert actual == [
        (0, 0),
        (0, 0),
        (1, 1),
        (1, 1),
        (128, pytest.approx(100_000, rel=0.25)),
    ]
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_distinct_count_estimates_are_unbiased_on_sample_corpus(spark, sample_dir):
    result = queries.document_fingerprints(spark, sample_dir)
    assert "Exchange" not in plan(result)
    texts = dict(
        rows(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    actual = rows(result)
    ratios = [count / len(shingles(texts[doc_id])) for doc_id, _, count in actual]
    assert np.mean(ratios) == pytest.approx(1, abs=0.02) and np.std(ratios) < 0.1
    assert len(
        {(texts[doc_id], fingerprint) for doc_id, fingerprint, _ in actual}
    ) == len(set(texts.values()))
