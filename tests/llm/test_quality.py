import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr, lit, when

from stablemate.llm import attention, quality, queries
from stablemate.llm.passages import PASSAGE_WORDS, extract_passage_features
from stablemate.llm.quality import fit_quality_model, score_quality
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    table,
    add_conflicting_columns,
)
from tests.support.compare import rows
from tests.support.plans import plan

LABEL_SCHEMA = "doc_id long, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = attention.Weights(
        *(rng.normal(0, 0.5, param.shape) for param in attention.init_weights(4, rng))
    )
    instances = rng.normal(size=(9, 4))
    bag_sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 0.5])

    def compute_loss():
        score = attention.forward(weights, instances, bag_sizes).score
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for param, gradient in zip(
        weights,
        attention.compute_gradients(weights, instances, bag_sizes, labels),
        strict=True,
    ):
        delta = rng.normal(0, 1e-7, param.shape)
        loss_before = compute_loss()
        param += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_features_are_independent_of_batching():
    texts = [
        "a a b c a b c",
        None,
        "  a",
        " ".join(prose(random.Random(1), 200)),
        "",
        "X!! X!!\nX!!",
    ]
    batch_features, passage_counts = extract_passage_features(pa.array(texts))
    assert passage_counts.tolist() == [1, 1, 1, 4, 1, 1]
    assert (
        batch_features
        == np.vstack(
            [
                extract_passage_features(pa.array([text], pa.string()))[0]
                for text in texts
            ]
        )
    ).all()


def test_attention_identifies_spam_passage(spark):
    rng = random.Random(2)
    texts = []
    spam_index_by_doc = {}
    for doc_id in range(600):
        passages = [prose(rng, PASSAGE_WORDS) for _ in range(rng.randint(4, 20))]
        if doc_id % 2:
            # Replace one passage with synthetic spam.
            spam_index_by_doc[doc_id] = rng.randrange(len(passages))
            passages[spam_index_by_doc[doc_id]] = [
                f"{word.upper()}$$" for word in prose(rng, PASSAGE_WORDS)
            ]
        texts.append(" ".join(word for passage in passages for word in passage))
    docs_df = documents(spark, texts)
    model = fit_quality_model(
        docs_df, table(spark, LABEL_SCHEMA, ((n, 1 - n % 2) for n in range(400)))
    )

    predictions = rows(
        score_quality(docs_df.filter("doc_id >= 400"), model),
        "doc_id",
        "predicted",
        "top_passage",
    )
    assert all(predicted == 1 - doc_id % 2 for doc_id, predicted, _ in predictions)
    assert all(
        top_passage == spam_index_by_doc[doc_id]
        for doc_id, _, top_passage in predictions
        if doc_id % 2
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scores_df = queries.quality_scores(spark, sample_dir)
    assert "Exchange" not in plan(scores_df)
    accuracy_df = (
        scores_df.join(labels_df, "doc_id")
        .filter("held_out")
        .select(avg(expr("int(predicted = quality)")))
    )
    assert accuracy_df.first()[0] > 0.95

    # Repartitioning, changing the metadata and flipping the held-out labels must not affect the scores.
    modified_df = docs_df.withColumns(
        {"lang": lit("xx"), "source": lit(None).cast("string")}
    ).repartition(7)
    modified_df.write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    expected = rows(scores_df, "doc_id", "held_out", "score")
    assert (
        rows(
            queries.quality_scores(spark, str(tmp_path)), "doc_id", "held_out", "score"
        )
        == expected
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, _ in expected
    )


@pytest.mark.parametrize(
    ("bounds", "bags"), [({"max_documents": 7}, 7), ({"max_passages": 20}, 6), ({}, 30)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bounds, bags):
    monkeypatch.setattr(
        quality, "fit", lambda instances, bag_sizes, labels, seed: bag_sizes.tolist()
    )
    docs_df = documents(spark, ["word " * 3 * PASSAGE_WORDS] * 30)
    assert (
        fit_quality_model(
            docs_df, table(spark, LABEL_SCHEMA, ((n, 1) for n in range(90))), **bounds
        )
        == [3] * bags
    )


def test_handles_edge_case_rows_and_labels(spark):
    long_text = " ".join(prose(random.Random(3), 64_000))
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "same"),
        (4, "same"),
        (5, long_text),
        (None, "same"),
    ]
    docs_df = add_conflicting_columns(
        table(spark, "doc_id long, text string", edge_cases), "score", "quality"
    )
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        [(1, 0), (2, None), (4, 0), (4, 1), (5, 1), (None, 0), (99, 0)],
    )
    result = score_quality(
        docs_df, fit_quality_model(docs_df, add_conflicting_columns(labels_df, "text"))
    ).toArrow()

    assert_conflicting_columns_preserved(result)
    actual = rows(result, "doc_id", "n_passages", "score")
    assert [n_passages for _, n_passages, _ in actual] == [1, 1, 1, 1, 1, 1000, 1]
    assert [score for _, _, score in actual] == pytest.approx(
        [0, 0, 0, 0.5, 0.5, 1, 0.5], abs=0.1
    )


def test_model_fitted_on_empty_input_rejects_no_documents(spark):
    docs_df = documents(spark, ["a text", None])
    empty_df = documents(spark, [])
    model = fit_quality_model(empty_df, table(spark, LABEL_SCHEMA, []))
    assert rows(score_quality(docs_df, model), "score", "predicted") == [
        (0.5, 1),
        (0.5, 1),
    ]
    assert score_quality(empty_df, model).collect() == []
