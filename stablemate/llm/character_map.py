"""Byte-level transducer that applies SentencePiece normalisation rules, such as NFKC or case folding.

A model serialises its rules as a four-byte size, a double-array trie of that size and the null-terminated replacement
strings. The trie already serves as the transition table, so it is traversed without being unpacked.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stablemate.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    local_indices,
    to_utf8_buffers,
)


class CharacterMap:
    """Normalises text using leftmost-longest rule matching. Unmatched bytes are copied unchanged."""

    def __init__(self, precompiled_charsmap: bytes):
        trie_size = int.from_bytes(precompiled_charsmap[:4], "little")
        units = np.frombuffer(precompiled_charsmap[4 : 4 + trie_size], "<u4")
        # Decode the bit fields of each double-array unit.
        self._labels = units & 0x800000FF
        self._is_final = (units & 0x100) > 0
        self._bases = (units >> 10) << ((units & 0x200) >> 6)
        self._outputs = units & 0x7FFFFFFF

        self._replacements = np.frombuffer(
            precompiled_charsmap[4 + trie_size :], np.uint8
        )
        self._replacement_ends = np.flatnonzero(self._replacements == 0)

    def rewrite(self, texts: pa.Array) -> pa.Array:
        """Apply all rules to each text. Nulls are preserved, and matches never cross text boundaries."""
        data, offsets = to_utf8_buffers(texts)
        starts, ends, outputs = self._longest_matches(data, offsets)
        is_selected = _select_leftmost_matches(starts, ends)
        starts = starts[is_selected]
        ends = ends[is_selected]
        outputs = outputs[is_selected]

        # Each input byte emits itself if unmatched, the replacement if it starts a match, and nothing otherwise.
        sources = np.arange(len(data))
        lengths = np.ones(len(data), np.int64)
        lengths[np.repeat(starts, ends - starts) + local_indices(ends - starts)] = 0
        lengths[starts] = (
            self._replacement_ends[np.searchsorted(self._replacement_ends, outputs)]
            - outputs
        )
        sources[starts] = len(data) + outputs
        result = np.concatenate([data, self._replacements])[
            np.repeat(sources, lengths) + local_indices(lengths)
        ]
        return pc.if_else(
            texts.is_valid(),
            to_binary_array(result, counts_to_offsets(lengths)[offsets]).cast(
                pa.string()
            ),
            None,
        )

    def _longest_matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and replacement offset of the longest match at each position that has one."""
        is_last = np.zeros(len(data) + 1, bool)
        is_last[offsets[1:] - 1] = True
        ends, outputs = np.zeros((2, len(data)), np.int64)

        positions = np.arange(len(data))
        state = np.full(len(data), self._bases[0])
        length = 1
        while len(positions):
            transition = state ^ data[positions]
            is_match = self._labels[transition] == data[positions]
            positions = positions[is_match]
            transition = transition[is_match]
            state = transition ^ self._bases[transition]
            is_final = self._is_final[transition]
            end = positions[is_final] + 1
            ends[end - length], outputs[end - length] = (
                end,
                self._outputs[state[is_final]],
            )
            has_next = ~is_last[positions]
            positions = positions[has_next] + 1
            state = state[has_next]
            length = length + 1
        starts = np.flatnonzero(ends)
        return starts, ends[starts], outputs[starts]


def _select_leftmost_matches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the non-overlapping matches that a greedy left-to-right scan selects.

    A match is selected if no earlier match overlaps it, or if it is the first one after the end of a selected match.
    """
    is_selected = np.append(
        starts >= np.maximum.accumulate(np.append(0, ends))[:-1], True
    )
    next_match = np.searchsorted(starts, ends)
    frontier = np.flatnonzero(is_selected[:-1])
    while len(frontier):
        frontier = next_match[frontier]
        frontier = frontier[~is_selected[frontier]]
        is_selected[frontier] = True
    return is_selected[:-1]
