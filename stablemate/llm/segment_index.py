"""Pigeonhole filter for the Jaccard join: set segmentation, the inverted index and probe selection.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015). Within a
size band, shingles are hashed into the same segments. Two similar sets differ in at most H shingles. Each set allocates
H + 1 *units* across its segments. One unit probes for sets with an identical segment, and a second also probes for
segments that differ by one shingle, using one-deletion neighbourhoods. Any allocation is guaranteed to find every
similar set, so units are assigned to the segments with the shortest posting lists.

A *member* is a distinct set in one band. There are about as many index entries as shingles, so they are shuffled as
arrays, with one row per batch and hash bucket. Each bucket's task prunes long posting lists incrementally, so its
memory usage does not depend on how many sets share a segment.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, struct

from stablemate.llm.arrays import (
    list_lengths,
    to_list_array,
    counts_to_offsets,
    parent_indices,
    local_indices,
    run_lengths,
    mix64,
    iter_slices,
)
from stablemate.llm.words import shingle_sets

ENTRIES_PER_BUCKET = 1 << 20
ENTRIES_PER_MERGE = 1 << 18
MIN_BUCKETS = 64
# A posting list is hot if it exceeds these sizes in one batch or in its bucket. It is then represented by one entry.
CROWD_IN_BATCH, CROWD_IN_BUCKET = 16, 1024


@dataclass(frozen=True)
class SizeBands:
    """Groups sets by size. Band b compares sets of 2^(b-1) to 2^b - 1 shingles with all sets at least as large."""

    threshold: Fraction

    def memberships(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's bands, from that of its smallest possible match to its own, and the band count per set."""
        min_match_sizes = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        min_band = np.frexp(min_match_sizes)[1]
        max_band = np.frexp(sizes)[1]
        band_counts = np.where(sizes > 0, max_band - min_band + 1, 0)
        return (
            np.repeat(min_band, band_counts) + local_indices(band_counts),
            band_counts,
        )

    def segments(self, band_ids: np.ndarray) -> np.ndarray:
        """Return the number of segments for each band.

        The count is large enough for a set with no matches to have H + 1 non-empty, potentially unique segments.
        """
        return (
            np.ceil(1.2 * float(1 / self.threshold - 1) * 2.0**band_ids).astype(
                np.int64
            )
            + 16
        )

    def units(self, sizes: np.ndarray, band_ids: np.ndarray) -> np.ndarray:
        """Return the H + 1 units that each set requires, based on its largest possible match in the band."""
        numerator, denominator = self.threshold.as_integer_ratio()
        band_max = (1 << band_ids.astype(np.int64)) - 1
        max_match_sizes = np.where(
            sizes > band_max, band_max, sizes * denominator // numerator
        )
        return (denominator - numerator) * (sizes + max_match_sizes) // (
            denominator + numerator
        ) + 1


def describe_set(text: Column, shingle_width: int, bands: SizeBands) -> Column:
    """Return the ``size``, 128-bit digest and ``members`` of a text's shingle set, with each member's required units."""

    @arrow_udf(
        "size long, digest long, second_digest long, members array<struct<member long, band long, units long>>"
    )
    def compute_set_metadata(texts: pa.Array) -> pa.Array:
        shingles, sizes = shingle_sets(texts, shingle_width)
        digests = _sum_hashes(shingles, sizes)
        band_ids, band_counts = bands.memberships(sizes)
        members = pa.StructArray.from_arrays(
            [
                np.repeat(digests, band_counts) + band_ids,
                band_ids,
                bands.units(np.repeat(sizes, band_counts), band_ids),
            ],
            ["member", "band", "units"],
        )
        return pa.StructArray.from_arrays(
            [
                sizes,
                digests,
                _sum_hashes(mix64(shingles), sizes),
                to_list_array(members, band_counts),
            ],
            ["size", "digest", "second_digest", "members"],
        )

    return compute_set_metadata(text)


def count_unshared_segments(
    texts: DataFrame, shingle_width: int, bands: SizeBands, total_shingles: int
) -> DataFrame:
    """Count the segments unique to each ``member``. They cost nothing to probe, so the count column is ``free``.

    Two members are enough to prove that a segment is shared, so each batch emits at most two entries per signature.
    """
    num_buckets = _bucket_count(total_shingles // 2)

    def build_index_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, sizes = shingle_sets(batch["text"], shingle_width)
            digests, distinct_idx = np.unique(
                _sum_hashes(shingles, sizes), return_index=True
            )
            band_ids, band_counts = bands.memberships(sizes[distinct_idx])
            segments = _Segments(
                to_list_array(shingles, sizes).take(
                    np.repeat(distinct_idx, band_counts)
                ),
                band_ids,
                bands,
            )

            segment_idx = segments.held()
            segment_idx = segment_idx[np.argsort(segments.signatures[segment_idx])]
            segment_idx = np.sort(
                segment_idx[
                    local_indices(run_lengths(segments.signatures[segment_idx])) < 2
                ]
            )
            signatures = segments.signatures[segment_idx]
            # A 32-bit signature prefix is enough within a bucket: a collision can only make a segment look shared.
            prefixes = (signatures >> 32).astype(np.int32)
            member_ids = (np.repeat(digests, band_counts) + band_ids)[
                segments.owners[segment_idx]
            ]
            yield _pack_buckets(
                signatures % num_buckets, marks=prefixes, members=member_ids
            )

    def count_unique(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for prefixes, member_ids in _unpack_bucket(batches, "marks", "members"):
            prefixes, min_ids, max_ids = _merge_chunks(
                buffered, [prefixes, member_ids, member_ids]
            )
            starts = counts_to_offsets(run_lengths(prefixes))[:-1]
            buffered = [
                prefixes[starts],
                np.minimum.reduceat(min_ids, starts),
                np.maximum.reduceat(max_ids, starts),
            ]
        _, min_ids, max_ids = buffered
        yield pa.record_batch(
            list(np.unique(min_ids[min_ids == max_ids], return_counts=True)),
            ["member", "free"],
        )

    entries = texts.select("text").mapInArrow(
        build_index_entries, "bucket long, marks array<int>, members array<long>"
    )
    partial_counts = entries.groupBy("bucket").applyInArrow(
        count_unique, "member long, free long"
    )
    return partial_counts.groupBy("member").agg(F.sum("free").alias("free"))


def find_shared_posting_lists(
    members: DataFrame, bands: SizeBands, total_shingles: int
) -> DataFrame:
    """Index each member's segments and one-deletion neighbourhoods, and return those that match another member's.

    Each element of ``hits`` holds a ``segment``, its ``posting`` list id, and the number of entries that a probe for
    ``equal`` or ``near`` segments would return. The lowest bit of a list id marks a list of deletions. Lists with the
    same members share an id, so two near-duplicates match on a few join keys instead of hundreds. The length of a hot
    list is estimated, which can affect the cost of an allocation but never the join result.
    """
    num_buckets = _bucket_count(3 * total_shingles)

    def build_index_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments = _Segments(batch["shingles"], batch["band"].to_numpy(), bands)
            segment_idx, signatures = segments.with_deletions()
            member_ids = batch["member"].to_numpy()[segments.owners[segment_idx]]
            order = np.argsort(signatures)
            hot_sizes = np.empty(len(order), np.int32)
            is_redundant = np.empty(len(order), bool)
            hot_sizes[order], is_redundant[order] = _flag_hot_postings(
                signatures[order], member_ids[order], CROWD_IN_BATCH
            )
            yield _pack_buckets(
                np.where(is_redundant, member_ids, signatures >> 1) % num_buckets,
                signatures=signatures,
                members=member_ids,
                segments=segments.numbers[segment_idx].astype(np.int32),
                crowds=hot_sizes,
            )

    def find_bucket_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for *incoming, hot_sizes in _unpack_bucket(
            batches, "signatures", "members", "segments", "crowds"
        ):
            buffered = _merge_chunks(
                buffered, [*incoming, hot_sizes.astype(np.int64) * num_buckets]
            )
            hot_sizes, is_redundant = _flag_hot_postings(
                buffered[0], buffered[1], CROWD_IN_BUCKET
            )
            buffered[3] = np.maximum(buffered[3], hot_sizes)
            yield _find_signature_hits(*(values[is_redundant] for values in buffered))
            buffered = [values[~is_redundant] for values in buffered]
        yield _find_signature_hits(*buffered)

    entries = members.select("member", "band", "shingles").mapInArrow(
        build_index_entries,
        "bucket long, signatures array<long>, members array<long>, segments array<int>, crowds array<int>",
    )
    hits = entries.groupBy("bucket").applyInArrow(
        find_bucket_hits,
        "member long, segment int, posting long, equal long, near long",
    )
    hits_by_member = hits.repartition("member").groupBy("member")
    return hits_by_member.agg(
        collect_list(struct("segment", "posting", "equal", "near")).alias("hits")
    )


def _flag_hot_postings(
    signatures: np.ndarray, member_ids: np.ndarray, hot_threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's posting list size (0 unless the list is hot) and whether the entry is redundant.

    Entries must be sorted by signature. The lowest member id represents a hot list, and the rest are redundant.
    """
    group_sizes = run_lengths(signatures)
    hot_sizes = np.repeat(
        np.where(group_sizes > hot_threshold, group_sizes, 0), group_sizes
    )
    return hot_sizes, (hot_sizes > 0) & (
        member_ids
        != np.repeat(
            np.minimum.reduceat(member_ids, counts_to_offsets(group_sizes)[:-1]),
            group_sizes,
        )
    )


def _find_signature_hits(
    signatures: np.ndarray,
    member_ids: np.ndarray,
    segments: np.ndarray,
    hot_sizes: np.ndarray,
) -> pa.RecordBatch:
    """Return the entries that match another entry. The input must be sorted by signature.

    All entries that share a hot list's signature, ignoring the deletion bit, are assumed to match.
    """
    is_deletion = signatures & 1
    group_sizes = run_lengths(signatures >> 1)
    starts = counts_to_offsets(group_sizes)[:-1]
    hot_size = np.maximum.reduceat(hot_sizes, starts)
    n_deletions = np.add.reduceat(is_deletion, starts)
    group_digests = _sum_hashes(
        mix64(mix64(member_ids) + is_deletion.view(np.uint64)), group_sizes
    )
    posting_ids = (
        np.repeat(
            np.where(hot_size > 0, signatures[starts], group_digests) & ~1, group_sizes
        )
        | is_deletion
    )

    full_counts = np.repeat(group_sizes - n_deletions + hot_size, group_sizes)
    deletion_counts = np.repeat(n_deletions + hot_size, group_sizes)
    n_equal = np.where(is_deletion, 0, full_counts - 1)
    n_near = np.where(is_deletion, full_counts, deletion_counts)
    hits = {
        "member": member_ids,
        "segment": segments,
        "posting": posting_ids,
        "equal": n_equal,
        "near": n_near,
    }
    return pa.record_batch(hits).filter(n_equal + n_near > 0)


def select_cheapest_probes(
    shingles: Column, band: Column, hits: Column, bands: SizeBands
) -> Column:
    """Return the ids of the posting lists that a member must probe, allocating its units greedily by cost.

    Empty segments are not indexed. In the rare case that a tiny set's shingles hash to too few segments to allocate
    all its units, it falls back to the list keyed by its band id, which contains every member of the band.
    """

    @arrow_udf("array<long>")
    def select_probes(
        sets: pa.Array, band_ids: pa.Array, member_hits: pa.Array
    ) -> pa.Array:
        band_ids = band_ids.to_numpy()
        segments = _Segments(sets, band_ids, bands)
        segment_ids, posting_ids, n_equal, n_near = (
            field.to_numpy() for field in member_hits.flatten().flatten()
        )
        required_units = bands.units(list_lengths(sets), band_ids)

        probes = []
        for row, (segment_span, hit_span) in enumerate(
            zip(
                iter_slices(segments.per_set),
                iter_slices(list_lengths(member_hits)),
                strict=True,
            )
        ):
            allocation = allocate_units(
                segments.fill[segment_span],
                segment_ids[hit_span],
                n_equal[hit_span],
                n_near[hit_span],
                required_units[row],
            )
            if allocation is None:
                probes.append(band_ids[row : row + 1])
            else:
                allocated_units = allocation[segment_ids[hit_span]]
                equal_probes = posting_ids[hit_span][
                    (allocated_units > 0) & (n_equal[hit_span] > 0)
                ]
                near_probes = (
                    posting_ids[hit_span][
                        (allocated_units > 1) & (n_near[hit_span] > 0)
                    ]
                    ^ 1
                )
                probes.append(np.union1d(equal_probes, near_probes))
        return pa.array(probes, pa.list_(pa.int64()))

    return select_probes(shingles, band, hits)


def allocate_units(
    segment_sizes: np.ndarray,
    segment_ids: np.ndarray,
    n_equal: np.ndarray,
    n_near: np.ndarray,
    units: int,
) -> np.ndarray | None:
    """Allocate 0, 1 or 2 units to each segment, cheapest first. Return None if not all units can be allocated.

    A segment gets no more units than it has shingles. Its second unit requires the first, so when the second is
    cheaper, both are assigned their mean cost.
    """
    first_cost = np.where(
        segment_sizes > 0, np.bincount(segment_ids, n_equal, len(segment_sizes)), np.inf
    )
    second_cost = np.where(
        segment_sizes > 1, np.bincount(segment_ids, n_near, len(segment_sizes)), np.inf
    )
    mean_cost = (first_cost + second_cost) / 2
    costs = np.column_stack(
        [np.minimum(first_cost, mean_cost), np.maximum(second_cost, mean_cost)]
    ).ravel()
    selected = np.argsort(costs, kind="stable")[:units]
    return (
        np.bincount(selected // 2, minlength=len(segment_sizes))
        if np.isfinite(costs[selected]).sum() == units
        else None
    )


class _Segments:
    """The segments of a batch of members, as flat arrays. Signatures are sums, so deleting a shingle subtracts it."""

    def __init__(self, sets: pa.ListArray, band_ids: np.ndarray, bands: SizeBands):
        self.per_set = bands.segments(band_ids)
        self.owners, self.numbers = parent_indices(self.per_set), local_indices(
            self.per_set
        )

        sizes = list_lengths(sets)
        self._shingles = sets.flatten().to_numpy()
        self._homes = np.repeat(counts_to_offsets(self.per_set)[:-1], sizes)
        self._homes += ((self._shingles >> 32) + (1 << 31)) * np.repeat(
            self.per_set, sizes
        ) >> 32

        self.fill = np.bincount(self._homes, minlength=len(self.owners))
        self.signatures = mix64(band_ids[self.owners] << 48 | self.numbers).view(
            np.int64
        )
        np.add.at(self.signatures, self._homes, self._shingles)

    def held(self) -> np.ndarray:
        """Return the indices of the non-empty segments."""
        return np.flatnonzero(self.fill)

    def with_deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment index and signature of each non-empty segment and one-deletion variant.

        The lowest bit of the signature is set for deletions.
        """
        non_empty_idx = self.held()
        is_deletable = self.fill[self._homes] > 1
        deletion_segment_idx = self._homes[is_deletable]
        segment_idx = np.concatenate([non_empty_idx, deletion_segment_idx])
        deletion_signatures = (
            self.signatures[deletion_segment_idx] - self._shingles[is_deletable]
        )
        order = np.argsort(segment_idx, kind="stable")
        return (
            segment_idx[order],
            np.concatenate(
                [self.signatures[non_empty_idx] & ~1, deletion_signatures | 1]
            )[order],
        )


def _sum_hashes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each list of hashes, wrapping on overflow, to get an order-independent digest."""
    return np.diff(counts_to_offsets(hashes.view(np.int64))[counts_to_offsets(counts)])


def _bucket_count(num_entries: int) -> int:
    return max(MIN_BUCKETS, math.ceil(num_entries / ENTRIES_PER_BUCKET))


def _pack_buckets(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one row of arrays per bucket.

    The sort is stable, so each member's entries stay adjacent and compress well.
    """
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    counts = run_lengths(bucket_ids[order])
    arrays = {
        name: to_list_array(values[order], counts) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[counts_to_offsets(counts)[:-1]]], **arrays}
    )


def _unpack_bucket(
    batches: Iterator[pa.RecordBatch], *column_names: str
) -> Iterator[list[np.ndarray]]:
    """Yield a bucket's flattened columns in chunks, combining small batches to amortise the cost of merging."""
    buffered, num_entries = [], 0
    for batch in batches:
        buffered.append([batch[name].flatten().to_numpy() for name in column_names])
        num_entries += len(buffered[-1][0])
        if num_entries >= ENTRIES_PER_MERGE:
            yield _concat_chunks(*buffered)
            buffered, num_entries = [], 0
    if buffered:
        yield _concat_chunks(*buffered)


def _concat_chunks(*chunks: list[np.ndarray]) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*chunks, strict=True)]


def _merge_chunks(
    buffered: list[np.ndarray], incoming: list[np.ndarray]
) -> list[np.ndarray]:
    """Concatenate two chunks of entries and sort the result by the first column."""
    columns = _concat_chunks(buffered, incoming) if buffered else incoming
    order = np.argsort(columns[0])
    return [values[order] for values in columns]
