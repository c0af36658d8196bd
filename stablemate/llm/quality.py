"""A document quality classifier that uses attention-based multiple-instance learning over bags of passages.

Labels are per document, but the signal is often in a few passages. Executors split documents into passages and extract
features, and the small network in :mod:`stablemate.llm.attention` is fitted on a bounded sample of labelled documents.
Scoring is a single pass over all passages and requires no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, length, lit, xxhash64

from stablemate.llm.arrays import iter_slices
from stablemate.llm.attention import AttentionModel, fit
from stablemate.llm.frames import (
    limit_arrow_batch_size,
    with_derived_columns,
    row_key,
    checkpoint_step,
)
from stablemate.llm.passages import NUM_FEATURES, extract_passage_features
from stablemate.sources.scratch import release

# Half precision is enough for ratios over at most 64 words, and halves the data collected to the driver.
_SAMPLE_DTYPE = np.dtype("<f2")
_PASSAGE_BYTES = NUM_FEATURES * _SAMPLE_DTYPE.itemsize


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_passages: int = 60_000,
    seed: int = 0,
) -> AttentionModel:
    """Fit a model that predicts ``labels.quality`` (0 or 1, keyed by ``doc_id``) from document ``text`` alone.

    The training sample is the first ``max_documents`` labelled documents in a seeded order, capped at ``max_passages``
    passages in total. The defaults collect about 15 MB of features to the driver. Labels that are null, have a null id
    or match no document are ignored, and conflicting labels for a document are averaged. Duplicate rows count once.
    If there are no usable labels, the model scores every document 0.5.
    """
    limit_arrow_batch_size()
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )

    @arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        features, passage_counts = extract_passage_features(texts)
        return pa.array(
            [
                features[span].astype(_SAMPLE_DTYPE).tobytes()
                for span in iter_slices(passage_counts)
            ],
            pa.binary(),
        )

    sample = docs.select("doc_id", row_key().alias("key"), "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    bags = checkpoint_step(
        sample.dropDuplicates(["key"]).select(
            "draw", "key", "label", extract_features("text").alias("features")
        )
    )
    bag_sizes = bags.select(
        "draw", "key", (length("features") / _PASSAGE_BYTES).alias("passages")
    )
    bags_within_limit = (
        bag_sizes.filter(col("passages") <= max_passages)
        .withColumn("so_far", F.sum("passages").over(Window.orderBy("draw", "key")))
        .filter(col("so_far") <= max_passages)
    )
    train_bags = bags.join(broadcast(bags_within_limit), "key", "left_semi").select(
        "draw", "key.*", "label", "features"
    )
    train_bags = sorted(train_bags.collect())
    release(bags)

    instances = np.frombuffer(
        b"".join(bag.features for bag in train_bags), _SAMPLE_DTYPE
    ).reshape(-1, NUM_FEATURES)
    instance_counts = np.array(
        [len(bag.features) // _PASSAGE_BYTES for bag in train_bags]
    )
    return fit(
        instances, instance_counts, np.array([bag.label for bag in train_bags]), seed
    )


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 for each text, and a ``predicted`` label that is 1 if the score is >= 0.5.

    ``n_passages``, ``top_passage`` (zero-based, first on ties) and ``top_attention`` summarise the attention weights.
    A null, empty or blank text is scored as one empty passage, and long texts are not truncated. Rows are processed
    independently, so null ids, duplicates and empty tables need no special handling.
    """
    limit_arrow_batch_size()

    @arrow_udf("score double, n_passages long, top_passage long, top_attention double")
    def score_batch(texts: pa.Array) -> pa.Array:
        features, passage_counts = extract_passage_features(texts)
        prediction = model.predict(features, passage_counts)
        attention = [prediction.attention[span] for span in iter_slices(passage_counts)]
        return pa.StructArray.from_arrays(
            [
                prediction.score,
                passage_counts,
                np.int64([*map(np.argmax, attention)]),
                np.float64([*map(np.max, attention)]),
            ],
            ["score", "n_passages", "top_passage", "top_attention"],
        )

    # Round off floating-point noise, which varies with how rows are batched.
    return with_derived_columns(
        docs,
        score_batch("text"),
        lambda prediction: {
            "score": F.round(prediction["score"], 9),
            "predicted": (F.round(prediction["score"], 9) >= 0.5).cast("int"),
            "n_passages": prediction["n_passages"],
            "top_passage": prediction["top_passage"],
            "top_attention": F.round(prediction["top_attention"], 9),
        },
    )
