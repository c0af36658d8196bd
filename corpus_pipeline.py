"""Five-stage pipeline that turns raw documents into token ids for a training mix.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the
last preserve the input schema. Each result is written as Parquet to the shared checkpoint directory and read back,
so losing an executor only reruns a few tasks of one stage.

Nulls, empty or very long texts, duplicate rows, extra columns and empty tables are all supported; each stage documents
how it handles them. Extra columns pass through unchanged until the last stage, regardless of their names.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, octet_length, struct, when, xxhash64

from stablemate.llm.frames import checkpoint_step
from stablemate.llm.jaccard_join import near_duplicate_groups
from stablemate.llm.line_dedup import drop_repeated_lines
from stablemate.llm.mixing import apply_mix
from stablemate.llm.piece_transducer import compile_model
from stablemate.llm.quality import score_quality
from stablemate.llm.queries import read_table, plan_standard_mix, train_quality_model
from stablemate.llm.sentence_pieces import encode_pieces
from stablemate.llm.tokenizer_files import PIECE_MODEL, resolve_tokenizer_path
from stablemate.llm.words import has_words
from stablemate.sources.scratch import release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table in ``sf_dir``.

    Null and empty texts are scored normally, and duplicates score the same. Without usable labels, all rows are kept.
    """
    model = train_quality_model(docs, sf_dir)
    return _unwrap_rows(score_quality(_wrap_rows(docs), model).filter("predicted = 1"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and drop documents left without words as a result.

    Null or blank input texts pass through unchanged. Duplicate rows are rewritten identically.
    """
    deduped_df = drop_repeated_lines(_wrap_rows(docs))
    return _unwrap_rows(
        deduped_df.filter(has_words(col("text")) | (col("n_removed") == 0))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, and drop duplicate rows.

    Documents with no words or a null id are never matched as near duplicates and are kept.
    """
    canonical_df = near_duplicate_groups(_wrap_rows(docs)).filter(
        "doc_id <=> component_id"
    )
    return _unwrap_rows(
        canonical_df.withColumn("content", xxhash64("text")).dropDuplicates(
            ["doc_id", "content"]
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents to reach each source's target word share. Copies keep their ``doc_id``.

    A null source is treated as a separate source. Documents without words contribute nothing and are dropped.
    """
    return _unwrap_rows(apply_mix(plan_standard_mix(_wrap_rows(docs))))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, SentencePiece ids and token count. Null text yields null ids."""
    encoded_df = encode_pieces(docs, compile_model(resolve_tokenizer_path(PIECE_MODEL)))
    return encoded_df.select("doc_id", "source", "piece_ids", "n_pieces")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = checkpoint_step(stage(spark, docs, sf_dir))
        release(previous_df)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select operator inputs and nest the original row, with text nulled, in ``row`` to avoid name collisions."""
    row = struct("*").withField("text", lit(None).cast("string"))
    return docs.select(
        "doc_id",
        "text",
        "source",
        octet_length("text").alias("old_length"),
        row.alias("row"),
    )


def _unwrap_rows(wrapped_df: DataFrame) -> DataFrame:
    """Restore the original columns with the current text, recomputing ``n_chars`` if the text was shortened."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in wrapped_df.schema["row"].dataType.names:
        length_changed = octet_length("text") != col("old_length")
        row = row.withField(
            "n_chars",
            when(length_changed, length("text")).otherwise(col("row.n_chars")),
        )
    return wrapped_df.select(row.alias("row")).select("row.*")
