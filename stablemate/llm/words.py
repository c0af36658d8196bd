"""Word splitting and shingling.

Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    lit,
    regexp_replace,
    split,
)

from stablemate.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    local_indices,
    mix64,
    iter_slices,
    to_utf8_buffers,
)

# In Spark regular expressions, \s matches exactly the six delimiters listed above.
WORD_PATTERN = r"\S+"
SHINGLE_WORDS = 5

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def split_words(text: Column) -> Column:
    """Split text into an array of words. Splitting on one literal character is much faster than matching each word."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def has_words(text: Column) -> Column:
    """Return whether the text is neither null nor blank."""
    return coalesce(text.rlike(WORD_PATTERN), lit(False))


def count_words(text: Column) -> Column:
    """Return the number of words in the text, or 0 for null."""
    return coalesce(array_size(split_words(text)), lit(0)).cast("long")


class Words(NamedTuple):
    """Ordered word spans for a batch of texts. Every word is followed by a delimiter in ``data``."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray


def find_words(texts: pa.Array) -> Words:
    """Find word spans in the UTF-8 bytes of a batch. Null texts contain no words."""
    data, offsets = to_utf8_buffers(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    return Words(
        data, in_word, starts, ends - starts, np.diff(np.searchsorted(starts, offsets))
    )


def hash_words(words: Words) -> np.ndarray:
    """Compute a 64-bit hash of each ASCII-lowercased word, processing it in 8-byte chunks."""
    lowercased = np.concatenate([words.data, np.zeros(8, np.uint8)])
    lowercased |= ((lowercased >= ord("A")) & (lowercased <= ord("Z"))).view(
        np.uint8
    ) << 5
    uint64_view = np.ndarray(len(words.data), "<u8", lowercased, strides=(1,))

    chunk_counts = (words.lengths + 7) // 8
    chunk_offsets = 8 * local_indices(chunk_counts)
    remaining_bytes = np.repeat(words.lengths, chunk_counts) - chunk_offsets
    chunks = (
        uint64_view[np.repeat(words.starts, chunk_counts) + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return np.add.reduceat(
        mix64(chunks ^ mix64(remaining_bytes)), counts_to_offsets(chunk_counts)[:-1]
    )


def hash_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ``width``-word shingle and the shingle count per text.

    A non-blank text with fewer than ``width`` words forms a single shingle.
    """
    positions = np.arange(len(word_hashes)) + (width - 1) * parent_indices(word_counts)
    padded_hashes = np.zeros(
        len(word_hashes) + (width - 1) * (len(word_counts) + 1), np.uint64
    )
    padded_hashes[positions] = word_hashes

    window_hashes = np.zeros(len(padded_hashes) - width + 1, np.uint64)
    for offset, multiplier in enumerate(mix64(np.arange(width)) | 1):
        window_hashes += (
            multiplier * padded_hashes[offset : offset + len(window_hashes)]
        )
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return (
        mix64(
            window_hashes[
                positions[
                    local_indices(word_counts) < np.repeat(shingle_counts, word_counts)
                ]
            ]
        ),
        shingle_counts,
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as ascending signed 64-bit hashes, along with the size of each set."""
    words = find_words(texts)
    shingles, counts = hash_shingles(hash_words(words), words.per_text, width)
    shingles = shingles.view(np.int64)
    for text_slice in iter_slices(counts):
        shingles[text_slice].sort()

    offsets = counts_to_offsets(counts)
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return shingles[is_first_occurrence], np.diff(
        counts_to_offsets(is_first_occurrence)[offsets]
    )
