"""Per-task memoization of expensive word-level computations, since most words in a corpus are duplicates."""

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa

from stablemate.llm.arrays import to_binary_array, to_utf8_buffers

# Cache capacity in bytes of distinct words, and the batch size for computing uncached words.
REMEMBERED_BYTES = 8 << 20
WORDS_PER_CALL = 1 << 13


def split_before_spaces(
    texts: pa.Array, can_end_word: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split before each space whose preceding byte satisfies ``can_end_word``; return the words and per-text counts."""
    data, offsets = to_utf8_buffers(texts)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (data[1:] == ord(" ")) & can_end_word(data[:-1])
    is_word_start[offsets] = True
    starts = np.flatnonzero(is_word_start)
    return to_binary_array(data, starts), np.diff(np.searchsorted(starts, offsets))


class WordMemo:
    """A bounded cache of per-word results. Nothing is evicted, since the earliest words include the frequent ones."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], result_type: pa.DataType
    ):
        self._compute = compute
        self._places: dict[bytes, int] = {}
        self._results = pa.array([], result_type)
        self._room = REMEMBERED_BYTES

    def results_for(self, words: pa.Array) -> pa.Array:
        """Return one result per word, computing only the cache misses."""
        encoded = words.dictionary_encode()
        n_cached = len(self._places)
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        result_indices = np.fromiter(
            map(self._places.get, unique_words, repeat(-1)), np.int64, len(unique_words)
        )
        miss_indices = np.flatnonzero(result_indices < 0)
        result_indices[miss_indices] = n_cached + np.arange(len(miss_indices))

        new_words = encoded.dictionary.take(miss_indices)
        batches = (
            new_words.slice(start, WORDS_PER_CALL)
            for start in range(0, len(new_words), WORDS_PER_CALL)
        )
        results = pa.concat_arrays([self._results, *map(self._compute, batches)])

        _, byte_offsets = to_utf8_buffers(new_words)
        indices_to_cache = miss_indices[
            : np.searchsorted(byte_offsets, self._room, "right") - 1
        ]
        self._places.update(
            zip(
                unique_words[indices_to_cache],
                result_indices[indices_to_cache].tolist(),
                strict=True,
            )
        )
        self._results, self._room = (
            results[: n_cached + len(indices_to_cache)],
            self._room - byte_offsets[len(indices_to_cache)],
        )
        return results.take(result_indices[encoded.indices.to_numpy()])
