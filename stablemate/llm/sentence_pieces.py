"""SentencePiece encoding and decoding of a corpus with a compiled transducer.

The model is compiled once on the driver and serialised with the tasks, so executors need neither the model file nor
the SentencePiece package. No shuffle is required. Each task searches the lattice once per distinct word and caches
the shortest path.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, arrow_udf, coalesce, lit

from stablemate.llm.arrays import counts_to_offsets
from stablemate.llm.frames import limit_arrow_batch_size, with_derived_columns
from stablemate.llm.piece_transducer import Transducer
from stablemate.llm.word_memo import WordMemo


def encode_pieces(docs: DataFrame, transducer: Transducer) -> DataFrame:
    """Encode each full ``text`` without BOS or EOS tokens, adding ``piece_ids`` and their count ``n_pieces``.

    The ids match SentencePiece's output. A null text gets null ids and an empty text gets an empty list; both have 0
    pieces. Runtime is linear in text length. Rows are processed independently, so null ids, duplicates and empty
    tables need no special handling.
    """
    limit_arrow_batch_size()

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        word_cache = WordMemo(transducer.shortest_paths, pa.list_(pa.int32()))
        for texts in batches:
            words, word_counts = transducer.normalise(texts)
            word_encodings = word_cache.results_for(words)
            offsets = pa.array(
                word_encodings.offsets.to_numpy()[counts_to_offsets(word_counts)]
            )
            yield pa.ListArray.from_arrays(
                offsets, word_encodings.values, mask=texts.is_null()
            )

    return with_derived_columns(
        docs,
        encode("text"),
        lambda ids: {
            "piece_ids": ids,
            "n_pieces": coalesce(array_size(ids), lit(0)).cast("long"),
        },
    )


def decode_pieces(df: DataFrame, transducer: Transducer) -> DataFrame:
    """Decode each row's ``piece_ids`` into a ``decoded`` text column.

    This reverses :func:`encode_pieces` except for normalisation: a literal word boundary marker decodes to a space.
    Control pieces are skipped and fallback bytes that are not valid UTF-8 become U+FFFD. An empty list decodes to an
    empty string. A null list, or one with a null or out-of-range id, decodes to null.
    """
    limit_arrow_batch_size()

    @arrow_udf("string")
    def decode(encodings: pa.Array) -> pa.Array:
        return transducer.invert(encodings)

    return df.withColumn("decoded", decode("piece_ids"))
