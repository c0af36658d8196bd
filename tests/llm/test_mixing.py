import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stablemate.llm import queries
from stablemate.llm.mixing import (
    apply_mix,
    allocate_capped_targets,
    plan_mix,
    assign_cyclic_weights,
    allocate_sainte_lague,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    prose,
    table,
    add_conflicting_columns,
    words,
)
from tests.support.compare import rows

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=8).filter(any), st.integers(0, 60)
)
def test_sainte_lague_matches_sequential_highest_quotient_allocation(votes, seats):
    expected = [0] * len(votes)
    for _ in range(seats):
        expected[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * expected[party] + 1),
            )
        ] += 1
    assert allocate_sainte_lague(votes, seats) == expected


def test_sainte_lague_scales_to_very_large_totals():
    assert allocate_sainte_lague([3, 1, 2], 6 * 10**15 + 1) == [
        3 * 10**15 + 1,
        10**15,
        2 * 10**15,
    ]


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    weights = [Fraction(3), Fraction(1), Fraction(2), Fraction(0)]
    assert allocate_capped_targets(weights, [60, 900, 250, 50], Fraction(600)) == [
        60,
        290,
        250,
        0,
    ]
    assert allocate_capped_targets(weights, [60, 90, 25, 50], Fraction(600)) == [
        60,
        90,
        25,
        0,
    ]


def test_assigns_source_weights_in_code_point_order(spark):
    docs_df = table(spark, "source string", [["b"], [None], ["é"], ["Z"], ["b"], ["a"]])
    assert list(assign_cyclic_weights(docs_df, (3, 1, 2)).items()) == [
        ("Z", 3),
        ("a", 1),
        ("b", 2),
        ("é", 3),
        (None, 1),
    ]


def test_sample_mix_meets_source_targets(spark, sample_dir):
    mix_pdf = queries.source_mix(spark, sample_dir).toPandas()
    texts = dict(
        rows(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    assert dict(zip(mix_pdf.doc_id, mix_pdf["size"], strict=True)) == {
        doc_id: len(words(text)) for doc_id, text in texts.items()
    }
    assert mix_pdf.taken.between(0, 2 * mix_pdf["size"]).all()

    sources_pdf = mix_pdf.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    weights = [(3, 1, 2)[n % 3] for n in range(len(sources_pdf))]
    caps = 2 * sources_pdf["size"]
    is_uncapped = caps > 0
    for _ in weights:
        targets = (
            (1.5 * sources_pdf["size"].sum() - caps[~is_uncapped].sum())
            * is_uncapped
            * weights
            / (is_uncapped * weights).sum()
        )
        is_uncapped &= targets <= caps
    assert sources_pdf.target.tolist() == pytest.approx(
        targets.where(is_uncapped, caps).tolist()
    )
    assert (sources_pdf.source_size == sources_pdf["size"]).all()
    assert (sources_pdf.taken - sources_pdf.target).abs().max() <= 128


def test_mix_is_proportional_per_shard_and_deterministic_per_seed(spark):
    docs_df = spark.range(6_000).selectExpr(
        "id AS doc_id",
        "if(id % 4 = 0, 'rare', 'hot') AS source",
        "repeat('word ', int(id % 37)) AS text",
    )
    weights = {"hot": 1, "rare": 3}
    mix_plan_df = plan_mix(docs_df, weights, total_share=0.4, block_words=16)
    for _, hot_words, rare_words in rows(
        mix_plan_df.groupBy("shard").pivot("source", ["hot", "rare"]).sum("taken")
    ):
        assert (
            hot_words % 16 == rare_words % 16 == 0
            and 1.8 < rare_words / hot_words < 4.5
        )
    assert rows(plan_mix(docs_df.repartition(5), weights, 0.4, block_words=16)) == rows(
        mix_plan_df
    )
    reseeded_df = plan_mix(docs_df, weights, 0.4, block_words=16, seed=1)
    assert rows(reseeded_df, "doc_id", "taken") != rows(mix_plan_df, "doc_id", "taken")


def test_mix_matches_planned_word_counts_for_edge_case_rows(spark):
    long_text = "\n ".join(prose(random.Random(1), 50_000))
    edge_cases = [
        (1, "a", None),
        (2, "a", ""),
        (3, None, " x  y "),
        (3, None, " x  y "),
        (None, "b", "z"),
    ]
    edge_cases += [(4, "c", long_text), (5, "unweighted", "left out")]
    docs_df = add_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, edge_cases), "size", "shard", "taken", "copy"
    )
    mix_plan_df = plan_mix(docs_df, {"a": 1, "b": 1, "c": 1, None: 1}, total_share=1.5)
    assert_conflicting_columns_preserved(mix_plan_df.toArrow())
    assert rows(mix_plan_df, "doc_id", "size", "source_size", "target", "taken") == [
        (1, 0, 0, 0, 0),
        (2, 0, 0, 0, 0),
        (3, 2, 4, 8, 4),
        (3, 2, 4, 8, 4),
        (4, 50_000, 50_000, 75_000.5, 75_008),
        (5, 2, 2, 0, 0),
        (None, 1, 1, 2, 2),
    ]

    word_counts = Counter()
    for doc_id, text in rows(apply_mix(mix_plan_df), "doc_id", "text"):
        assert text in {3: " x  y ", 4: long_text, None: "z"}[doc_id]
        word_counts[doc_id] += len(words(text))
    assert word_counts == {3: 8, 4: 75_008, None: 2}


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_mix(
            queries.plan_standard_mix(table(spark, DOCUMENT_SCHEMA, []))
        ).collect()
        == []
    )
