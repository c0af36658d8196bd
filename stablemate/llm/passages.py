"""Split texts into passages and compute a fixed-length vector of word and character features for each."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa

from stablemate.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    local_indices,
    mix64,
)
from stablemate.llm.words import find_words, hash_shingles, hash_words

PASSAGE_WORDS = 64

# Each punctuation mark has its own class. Unlisted bytes (control characters) map to class 0.
_BYTE_GROUPS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0xE0)),
    bytes(range(0xE0, 0x100)),
    *(char.encode() for char in string.punctuation),
)
_CLASS_OF_BYTE = np.uint8(
    [
        next(
            (
                class_id
                for class_id, group in enumerate(_BYTE_GROUPS, 1)
                if byte in group
            ),
            0,
        )
        for byte in range(256)
    ]
)
_BYTE_CLASSES = len(_BYTE_GROUPS) + 1
_WORD_LENGTHS = 16
_WORD_BUCKETS = 64

NUM_FEATURES = _BYTE_CLASSES + _WORD_LENGTHS + _WORD_BUCKETS + 6


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of :data:`NUM_FEATURES` features per passage, and the passage count per text.

    Each text is split evenly into passages of at most :data:`PASSAGE_WORDS` words; a text with no words yields one
    empty passage. The features are normalized histograms of character classes, word lengths and word hash buckets;
    the fractions of words that end a line, repeat the previous word, repeat any earlier word in the passage, or start
    a trigram seen earlier in the text; and the passage and text lengths.
    """
    words = find_words(texts)
    hashes = hash_words(words)
    text_ids = parent_indices(words.per_text)
    positions = local_indices(words.per_text)
    passages_per_text = np.maximum(-(-words.per_text // PASSAGE_WORDS), 1)
    passage_ids = (
        counts_to_offsets(passages_per_text)[text_ids]
        + positions * passages_per_text[text_ids] // words.per_text[text_ids]
    )
    num_passages = int(passages_per_text.sum())
    passage_sizes = np.bincount(passage_ids, minlength=num_passages)

    def compute_histogram(
        item_passage_ids: np.ndarray, bin_ids: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            item_passage_ids * num_bins + bin_ids, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def compute_word_fraction(matched_passage_ids: np.ndarray) -> np.ndarray:
        return np.bincount(matched_passage_ids, minlength=num_passages) / np.maximum(
            passage_sizes, 1
        )

    trigrams, trigrams_per_text = hash_shingles(hashes, words.per_text, 3)
    is_trigram_start = positions < trigrams_per_text[text_ids]
    proportions = np.column_stack(
        [
            compute_histogram(
                np.repeat(passage_ids, words.lengths),
                _CLASS_OF_BYTE[words.data[words.in_word]],
                _BYTE_CLASSES,
            ),
            compute_histogram(
                passage_ids, np.minimum(words.lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS
            ),
            compute_histogram(
                passage_ids, hashes.view(np.int64) & (_WORD_BUCKETS - 1), _WORD_BUCKETS
            ),
            compute_word_fraction(
                passage_ids[
                    np.isin(words.data[words.starts + words.lengths], list(b"\r\n"))
                ]
            ),
            compute_word_fraction(
                passage_ids[(hashes == np.roll(hashes, 1)) & (positions > 0)]
            ),
            compute_word_fraction(
                passage_ids[_is_duplicate_in_group(hashes, passage_ids)]
            ),
            compute_word_fraction(
                passage_ids[is_trigram_start][
                    _is_duplicate_in_group(trigrams, text_ids[is_trigram_start])
                ]
            ),
        ]
    )
    log_lengths = np.log1p(
        [passage_sizes, np.repeat(words.per_text, passages_per_text)]
    ).T
    return (
        np.column_stack([np.sqrt(proportions), log_lengths]).astype(np.float32),
        passages_per_text,
    )


def _is_duplicate_in_group(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    return pd.Series(hashes ^ mix64(group_ids)).duplicated().to_numpy()
