"""Token counting with a content-hash cache, so each text is encoded only once per tokenizer version.

The cache is an append-only Parquet table of ``content_digest`` and ``n_tokens``, partitioned by ``tokenizer_digest``.
Retried or concurrent runs may write duplicate counts, which are harmless.
"""

import hashlib
import os
from collections.abc import Callable, Iterator, Sized
from dataclasses import dataclass
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    unhex,
    xxhash64,
)

from stablemate.llm.arrays import counts_to_offsets
from stablemate.llm.frames import (
    with_joined_columns,
    limit_arrow_batch_size,
    checkpoint_step,
)
from stablemate.llm.word_memo import WordMemo, split_before_spaces
from stablemate.sources import files
from stablemate.sources.scratch import release
from stablemate.sources.tables import empty_table

CACHE_SCHEMA = "content_digest BINARY, n_tokens BIGINT, tokenizer_digest STRING"
TEXTS_PER_CALL = 32


@dataclass(frozen=True)
class TokenizerVersion:
    """A serialized tokenizer: a ``.json`` file for the tokenizers package or a ``.model`` file for sentencepiece."""

    content: bytes
    is_json: bool

    @classmethod
    def read(cls, path: str | Path) -> "TokenizerVersion":
        path = Path(path)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"Expected a .json or .model file, not {path}")
        return cls(path.read_bytes(), path.suffix == ".json")

    @property
    def digest(self) -> str:
        """SHA-256 digest of the tokenizer file and the name and version of the package that loads it."""
        package = tokenizers if self.is_json else sentencepiece
        return hashlib.sha256(
            f"{package.__name__} {package.__version__}\n".encode() + self.content
        ).hexdigest()

    def counter(self) -> Callable[[pa.Array], pa.Array]:
        """Return a single-threaded token counter that does not add special tokens, truncate or pad."""
        if not self.is_json:
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return partial(_lengths, partial(processor.encode, num_threads=1))
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        count_fn = partial(
            _lengths, partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        )
        return (
            partial(_summed_over_words, WordMemo(count_fn, pa.int64()))
            if _preserves_word_boundaries(tokenizer)
            else count_fn
        )


def _lengths(encode: Callable[[list[str]], list[Sized]], texts: pa.Array) -> pa.Array:
    batches = batched(texts.cast(pa.large_string()).to_pylist(), TEXTS_PER_CALL)
    return pa.array(
        [len(tokens) for batch in batches for tokens in encode(list(batch))], pa.int64()
    )


def _preserves_word_boundaries(tokenizer: tokenizers.Tokenizer) -> bool:
    """Return whether splitting text between a visible ASCII character and a space leaves its tokens unchanged.

    The byte-level pre-tokenizer always splits there. No earlier step may span that boundary, and tokenization must
    be deterministic.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not getattr(tokenizer.model, "dropout", None)
        and not any(
            " " in token.content or token.lstrip or token.rstrip
            for token in added_tokens
        )
    )


def _summed_over_words(counts: WordMemo, texts: pa.Array) -> pa.Array:
    words, words_per_text = split_before_spaces(
        texts, lambda byte: (byte > ord(" ")) & (byte <= ord("~"))
    )
    return pa.array(
        np.diff(
            counts_to_offsets(counts.results_for(words).to_numpy())[
                counts_to_offsets(words_per_text)
            ]
        )
    )


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerVersion, cache_path: str
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full ``text``, writing any missing counts to the cache first.

    Normalisation is limited to what any tokenizer requires and cannot change a count: nulls become empty strings and
    invalid UTF-8 is repaired. Null and empty texts therefore have 0 bytes and 0 tokens. All rows are returned
    regardless of id, and duplicate texts are encoded once. Empty input returns no rows and leaves the cache unchanged.
    """
    store_missing_counts(docs, tokenizer, cache_path)
    counts = (
        _read_cached_counts(docs.sparkSession, tokenizer, cache_path)
        .groupBy(col("content_digest").alias("key"))
        .min("n_tokens")
    )
    return with_joined_columns(
        docs.withColumn("n_bytes", octet_length(_normalised_content()).cast("long")),
        _content_digest(),
        counts.toDF("key", "n_tokens"),
        lambda matched: {"n_tokens": matched["n_tokens"]},
    )


def store_missing_counts(
    docs: DataFrame, tokenizer: TokenizerVersion, cache_path: str
) -> int:
    """Encode distinct uncached texts, append their token counts to the cache and return the number of cache misses.

    Misses are identified using digests only, and each references one row to fetch its text from. This avoids skew
    from heavily duplicated texts, and a run with few misses shuffles no text at all.
    """
    limit_arrow_batch_size()
    texts = docs.select(
        _content_digest().alias("content_digest"),
        xxhash64("doc_id").alias("row"),
        _normalised_content(),
    )
    digests = texts.groupBy("content_digest").agg(F.min("row").alias("row"))
    misses = checkpoint_step(
        digests.join(
            _read_cached_counts(docs.sparkSession, tokenizer, cache_path),
            "content_digest",
            "left_anti",
        )
    )

    @arrow_udf("long")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(tokenizer.counter(), batches)

    if miss_count := misses.count():
        uncached_texts = texts.join(misses, misses.columns, "left_semi").dropDuplicates(
            misses.columns
        )
        counts = uncached_texts.select(
            "content_digest",
            encode("content").alias("n_tokens"),
            lit(tokenizer.digest).alias("tokenizer_digest"),
        )
        counts.write.mode("append").partitionBy("tokenizer_digest").parquet(cache_path)
    release(misses)
    return miss_count


def _normalised_content() -> Column:
    return make_valid_utf8(coalesce("text", lit(""))).alias("content")


def _content_digest() -> Column:
    return unhex(sha2(_normalised_content(), 256))


def _read_cached_counts(
    spark: SparkSession, tokenizer: TokenizerVersion, cache_path: str
) -> DataFrame:
    if not files.exists(spark, cache_path):
        return empty_table(spark, CACHE_SCHEMA)
    return (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(cache_path)
        .filter(col("tokenizer_digest") == tokenizer.digest)
    )
