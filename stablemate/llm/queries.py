"""Queries that apply each operator to a full table with production settings.

Each query takes a SparkSession and a directory containing its input tables as ``<name>.parquet``: ``documents``
(doc_id, text, source), ``labels`` (doc_id, quality), ``pages`` (page_id, url, html) or ``embeddings`` (vec_id,
embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from stablemate.llm.attention import AttentionModel
from stablemate.llm.fingerprints import sketch_to_hex, fingerprint_documents
from stablemate.llm.jaccard_join import near_duplicate_groups
from stablemate.llm.line_dedup import drop_repeated_lines
from stablemate.llm.mixing import plan_mix, assign_cyclic_weights
from stablemate.llm.neighbours import find_nearest_neighbours
from stablemate.llm.page_text import extract_main_text
from stablemate.llm.piece_transducer import compile_model
from stablemate.llm.quality import fit_quality_model, score_quality
from stablemate.llm.sentence_pieces import decode_pieces, encode_pieces
from stablemate.llm.token_counts import TokenizerVersion, count_tokens
from stablemate.llm.tokenizer_files import (
    BYTE_LEVEL_MODEL,
    PIECE_MODEL,
    resolve_tokenizer_path,
)
from stablemate.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from stablemate.sources.scratch import create_temp_folder

CONTEXT_TOKENS = 512
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_PASSES = 2
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate matching the third of documents held out for classifier evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_quality_model(docs: DataFrame, data_dir: str) -> AttentionModel:
    """Train a quality classifier on the labels in ``data_dir``, excluding held-out documents."""
    return fit_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a data mix 1.5 times the size of the corpus, sampling each word at most twice."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_PASSES
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    transducer = compile_model(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    decoded = decode_pieces(
        encode_pieces(read_table(spark, data_dir, "documents"), transducer), transducer
    )
    return decoded.selectExpr(
        "doc_id", "piece_ids", "n_pieces", "decoded <=> text AS round_trip"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that differ by at most one word from an earlier line in the corpus."""
    deduplicated = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, train_quality_model(docs, data_dir)).withColumn(
        "held_out", is_held_out()
    )
    return scored.select(
        "doc_id",
        "held_out",
        "score",
        "predicted",
        "n_passages",
        "top_passage",
        "top_attention",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shard in the standard mix."""
    return plan_standard_mix(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "shard",
        "copies",
        "excerpt_start",
        "excerpt_size",
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    grouped = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id")


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts. Pass ``cache_dir`` to reuse the counts in later runs."""
    tokenizer = TokenizerVersion.read(
        resolve_tokenizer_path(BYTE_LEVEL_MODEL, tokenizer_dir)
    )
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer,
        cache_dir or f"{create_temp_folder(spark)}/counts",
    )
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter("vec_id % 100 = 0"), embeddings, k=10
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text with boilerplate removal statistics."""
    return extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "partner_id",
        "n_lines",
        "n_shared",
        "n_marked",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and estimated number of distinct shingles."""
    sketches = fingerprint_documents(read_table(spark, data_dir, "documents"))
    return sketches.select(
        "doc_id", sketch_to_hex(col("sketch")).alias("fingerprint"), "distinct_shingles"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule or terms."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_terms",
        "soft_terms",
        "soft_weight",
    )
