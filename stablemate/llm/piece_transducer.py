"""A SentencePiece model compiled into a weighted finite-state transducer over the tropical semiring.

The transducer is the composition of

* the **normaliser**, which applies the model's character map, adds the dummy prefix, optionally collapses spaces
  and treats a space and the word boundary marker as the same symbol;
* the **lexicon**, a cyclic byte trie that emits each piece weighted by its negated score, with one **fallback** arc
  per byte for out-of-vocabulary characters. Without byte pieces, consecutive fallback arcs emit one unknown piece;
* for BPE models, a **filter** on adjacent pieces. Its weight is zero if applying BPE to their concatenated text yields
  the same two pieces, and infinity otherwise. It accepts only the BPE segmentation (Berglund and van der Merwe,
  "Formalizing BPE Tokenization", 2023).

Composing an input with the lexicon produces an acyclic lattice whose shortest path is the encoding. The filter is
composed on the fly. Each step is vectorised over all words in a batch.
"""

from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import sentencepiece_model_pb2 as model_format

from stablemate.llm.arrays import (
    list_lengths,
    to_list_array,
    counts_to_offsets,
    local_indices,
    iter_slices,
    to_utf8_buffers,
)
from stablemate.llm.character_map import CharacterMap
from stablemate.llm.word_memo import split_before_spaces

WORD_MARK = "▁"

_NO_PIECE = -1
_VERDICT_CACHE_SIZE = 1_048_573


def compile_model(path: str | Path) -> "Transducer":
    """Compile a unigram or BPE ``.model`` file. Raise ``ValueError`` if the model uses unsupported features."""
    model = model_format.ModelProto.FromString(Path(path).read_bytes())
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    types = model.SentencePiece
    unk_id = [entry.type for entry in model.pieces].index(types.UNKNOWN)
    vocab = {}
    fallback_ids = np.full(256, unk_id, np.int32)
    surfaces = []
    for piece_id, entry in enumerate(model.pieces):
        text = entry.piece.replace(WORD_MARK, " ")
        if entry.type == types.NORMAL:
            vocab[text] = piece_id
            surfaces.append(text.encode())
        elif entry.type == types.BYTE:
            surfaces.append(bytes.fromhex(text[3:5]))
            fallback_ids[surfaces[-1][0]] = piece_id
        else:
            surfaces.append(
                trainer.unk_surface.encode() if entry.type == types.UNKNOWN else b""
            )

    unsupported = {
        "a type other than unigram or BPE": trainer.model_type
        not in (trainer.UNIGRAM, trainer.BPE),
        "a character map for decoding": model.denormalizer_spec.precompiled_charsmap,
        "word marks at the end of words": trainer.treat_whitespace_as_suffix,
        "unescaped spaces": not normaliser.escape_whitespaces,
        "user-defined or unused pieces": {entry.type for entry in model.pieces}
        & {types.USER_DEFINED, types.UNUSED},
        "pieces that span words": any(" " in text.lstrip(" ") for text in vocab),
        "characters that are no pieces": not {" ", *"".join(vocab)} <= vocab.keys(),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"Cannot compile {path}: it has {', '.join(reasons)}")

    weights = -np.array([entry.score for entry in model.pieces])
    merge_filter = (
        _MergeFilter(vocab, weights) if trainer.model_type == trainer.BPE else None
    )
    return Transducer(
        _Normaliser(
            (
                CharacterMap(normaliser.precompiled_charsmap)
                if normaliser.precompiled_charsmap
                else None
            ),
            normaliser.add_dummy_prefix,
            normaliser.remove_extra_whitespaces,
        ),
        _Lexicon(
            merge_filter.buildable if merge_filter else vocab,
            weights,
            fallback_ids,
            unk_id,
        ),
        merge_filter,
        pa.array(surfaces, pa.large_binary()),
        {piece_id for text, piece_id in vocab.items() if text.startswith(" ")},
    )


class Transducer:
    """A compiled SentencePiece model that encodes text to piece ids and decodes piece ids to text."""

    def __init__(
        self,
        normaliser: "_Normaliser",
        lexicon: "_Lexicon",
        merge_filter: "_MergeFilter | None",
        surfaces: pa.Array,
        word_start_ids: set[int],
    ):
        self._normaliser = normaliser
        self._lexicon = lexicon
        self._merges = merge_filter
        self._surfaces = surfaces
        self._marked = word_start_ids

    def normalise(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise the texts and return their words and the word count per text.

        Texts are split before each run of spaces, which is safe because no arc crosses that boundary.
        """
        return split_before_spaces(
            self._normaliser.apply(texts), lambda byte: byte != ord(" ")
        )

    def shortest_paths(self, words: pa.Array) -> pa.ListArray:
        """Return the piece ids on each normalised word's shortest path, breaking ties by the longest last piece."""
        data, offsets = to_utf8_buffers(words)
        starts, ends, piece_ids = self._lexicon.compose(data, offsets)

        # States that no arc spans are cut points on every path, so the sublattices between them are solved in parallel.
        span_deltas = np.bincount(starts + 1, minlength=len(data) + 1) - np.bincount(
            ends, minlength=len(data) + 1
        )
        is_cut_point = np.cumsum(span_deltas) == 0
        cut_points = np.flatnonzero(is_cut_point)
        depths = local_indices(np.diff(cut_points))
        depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))[starts]
        order = np.argsort(depths, kind="stable")
        starts = starts[order]
        ends = ends[order]
        piece_ids = piece_ids[order]

        distance = np.full(len(data) + 1, np.inf)
        last_piece = np.zeros(len(data) + 1, np.int32)
        backpointers = np.zeros(len(data) + 1, np.int64)
        for depth, arcs in enumerate(iter_slices(np.bincount(depths))):
            start = starts[arcs]
            end = ends[arcs]
            piece_id = piece_ids[arcs]
            cost = self._lexicon.weights[piece_id]
            if depth:
                cost += distance[start]
                if self._merges:
                    cost += self._merges.weights(last_piece[start], piece_id)
            improved = np.flatnonzero(cost < distance[end])
            end = end[improved]
            distance[end], last_piece[end], backpointers[end] = (
                cost[improved],
                piece_id[improved],
                start[improved],
            )

        on_path = np.zeros(len(data) + 1, bool)
        states = cut_points[1:]
        while len(states):
            on_path[states] = True
            states = backpointers[states]
            states = states[~is_cut_point[states]]

        is_unknown = on_path & (last_piece == self._lexicon.unknown)
        on_path[
            np.setdiff1d(np.flatnonzero(is_unknown[:-1] & is_unknown[1:]), offsets)
        ] = False
        return to_list_array(last_piece[on_path], np.diff(np.cumsum(on_path)[offsets]))

    def invert(self, encodings: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. A null list, or one with a null or out-of-range id, decodes to null."""
        ids = encodings.flatten().fill_null(_NO_PIECE).to_numpy()
        row_offsets = counts_to_offsets(list_lengths(encodings))
        is_invalid_id = (ids < 0) | (ids >= len(self._surfaces))
        is_decodable = encodings.is_valid().to_numpy(zero_copy_only=False)
        is_decodable[
            np.searchsorted(row_offsets, np.flatnonzero(is_invalid_id), "right") - 1
        ] = False

        data, byte_offsets = to_utf8_buffers(
            self._surfaces.take(np.where(is_invalid_id, 0, ids))
        )
        texts = [None] * len(encodings)
        for row in np.flatnonzero(is_decodable):
            row_start = row_offsets[row]
            row_end = row_offsets[row + 1]
            byte_start = byte_offsets[row_start] + self._prefix_length(
                ids[row_start:row_end]
            )
            texts[row] = _decode_utf8(
                data[byte_start : byte_offsets[row_end]].tobytes()
            )
        return pa.array(texts, pa.string())

    def _prefix_length(self, ids: np.ndarray) -> int:
        """Count the leading word boundary markers to strip: the first, or one per piece if spaces are collapsed."""
        length = 0
        collapse_spaces = self._normaliser.squeezes
        for piece_id in ids if self._normaliser.prefixes or collapse_spaces else ():
            is_word_start = piece_id in self._marked
            length += is_word_start
            if len(self._surfaces[piece_id].as_py()) > (
                is_word_start and collapse_spaces
            ):
                break
        return length


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, substituting one replacement character for each invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            dict.fromkeys(range(0xDC80, 0xDD00), "�")
        )


class _Normaliser(NamedTuple):
    """The text normalisation that a model applies before tokenization."""

    characters: CharacterMap | None
    prefixes: bool
    squeezes: bool

    def apply(self, texts: pa.Array) -> pa.Array:
        """The normalised bytes. A text that the character map empties keeps its prefix, unless spaces are squeezed."""
        is_empty = pc.equal(texts, "")
        if self.characters:
            texts = self.characters.rewrite(texts)
        if self.squeezes:
            texts = pc.replace_substring_regex(
                pc.utf8_rtrim(pc.utf8_ltrim(texts, " "), f" {WORD_MARK}"), " +", " "
            )
            is_empty = pc.equal(texts, "")
        texts = pc.replace_substring(texts, WORD_MARK, " ").cast(pa.binary())
        return (
            pc.if_else(is_empty, texts, pc.binary_join_element_wise(b"", texts, b" "))
            if self.prefixes
            else texts
        )


class _Lexicon:
    """A byte trie over the vocabulary. Arc n is labelled ``state * 256 + byte`` and leads to state n + 1."""

    def __init__(
        self,
        vocab: Mapping[str, int],
        weights: np.ndarray,
        fallback_ids: np.ndarray,
        unk_id: int,
    ):
        self.weights = weights
        self.fallbacks = fallback_ids
        self.unknown = unk_id
        arcs, outputs = {}, {}
        for text, piece_id in vocab.items():
            state = 0
            for byte in text.encode():
                state = arcs.setdefault(state << 8 | byte, len(arcs) + 1)
            outputs[state] = piece_id
        self._arcs = pd.Index(list(arcs))
        self._outputs = np.array(
            [outputs.get(state, _NO_PIECE) for state in range(len(arcs) + 1)], np.int32
        )

    def compose(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Build the lattice for a batch of words. Return each arc's start and end byte positions and its piece id."""
        is_word_end = np.zeros(len(data), bool)
        is_word_end[offsets[1:] - 1] = True
        longest_match_end = np.zeros(len(data), np.int64)

        arcs, length = [], 1
        pos = np.arange(len(data))
        state = np.zeros(len(data), np.int64)
        while len(pos):
            state = self._arcs.get_indexer(state << 8 | data[pos]) + 1
            piece_id = self._outputs[state]
            matched = np.flatnonzero(piece_id != _NO_PIECE)
            end = pos[matched] + 1
            longest_match_end[end - length] = end
            arcs.append((end - length, end, piece_id[matched]))
            active = np.flatnonzero((state > 0) & ~is_word_end[pos])
            pos = pos[active] + 1
            state = state[active]
            length = length + 1

        uncovered = np.flatnonzero(
            np.maximum.accumulate(longest_match_end) <= np.arange(len(data))
        )
        arcs.append((uncovered, uncovered + 1, self.fallbacks[data[uncovered]]))
        return tuple(np.concatenate(column) for column in zip(*arcs, strict=True))


class _MergeFilter:
    """A filter that accepts only the pairs of pieces that can be adjacent in a BPE encoding.

    Each piece has a merge history, which stores the first symbol, last symbol and next merge weight at every BPE step.
    A pair's histories are replayed in weight order, and the pair is rejected if a merge across the boundary would apply.
    """

    def __init__(self, vocab: Mapping[str, int], weights: np.ndarray):
        self._size = len(weights)
        piece_weights = {
            text: float(weights[piece_id]) for text, piece_id in vocab.items()
        }
        merges = {
            vocab[text[:split]] * self._size + vocab[text[split:]]: weight
            for text, weight in piece_weights.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        self._merges = pd.Index(list(merges))
        self._merge_weights = np.array([*merges.values(), np.inf])

        histories = [[(piece_id, piece_id, np.inf)] for piece_id in range(self._size)]
        self.buildable = {}
        for text, piece_id in vocab.items():
            steps = list(self._merge_steps(text, piece_weights))
            histories[piece_id] = [
                (vocab[symbols[0]], vocab[symbols[-1]], weight)
                for symbols, weight in steps
            ]
            if steps[-1][0] == [text]:
                self.buildable[text] = piece_id
        self._first_steps = counts_to_offsets([len(history) for history in histories])
        steps = [step for history in histories for step in history]
        self._firsts, self._lasts, self._next_weights = map(
            np.array, zip(*steps, strict=True)
        )
        self._verdicts = None

    @staticmethod
    def _merge_steps(
        text: str, piece_weights: Mapping[str, float]
    ) -> Iterator[tuple[list[str], float]]:
        symbols, weight = list(text), 0.0
        while weight < np.inf:
            candidates = (
                (piece_weights.get(symbols[i] + symbols[i + 1], np.inf), i)
                for i in range(len(symbols) - 1)
            )
            weight, i = min(candidates, default=(np.inf, 0))
            yield symbols, weight
            symbols = [*symbols[:i], "".join(symbols[i : i + 2]), *symbols[i + 2 :]]

    def weights(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return 0 for each accepted pair and infinity for each rejected one, using a fixed-size result cache."""
        if self._verdicts is None:
            self._verdicts = np.full(_VERDICT_CACHE_SIZE, -1)
        pair_keys = left.astype(np.int64) * self._size + right
        cache_entries = self._verdicts[pair_keys % _VERDICT_CACHE_SIZE]
        if len(misses := np.flatnonzero(cache_entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            new_entries = self._verdicts[new_keys % _VERDICT_CACHE_SIZE] = (
                new_keys << 1 | self._merge_across(*np.divmod(new_keys, self._size))
            )
            cache_entries[misses] = new_entries[inverse]
        return np.array([0, np.inf])[cache_entries & 1]

    def _merge_across(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_rejected = np.zeros(len(left), bool)
        pair_idx = np.arange(len(left))
        left = self._first_steps[left]
        right = self._first_steps[right]
        while len(pair_idx):
            cross_weight = self._merge_weights[
                self._merges.get_indexer(
                    self._lasts[left] * self._size + self._firsts[right]
                )
            ]
            left_weight = self._next_weights[left]
            right_weight = self._next_weights[right]
            # When weights tie, the leftmost merge is applied first.
            is_rejected[pair_idx] = (cross_weight < left_weight) & (
                cross_weight <= right_weight
            )
            is_active = ~is_rejected[pair_idx] & (
                np.minimum(left_weight, right_weight) < np.inf
            )
            left = left + (left_weight <= right_weight)
            right = right + (left_weight > right_weight)
            pair_idx = pair_idx[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_rejected
