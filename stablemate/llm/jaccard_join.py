"""Exact Jaccard self-join on word shingles that groups near-duplicate documents.

1. Documents with identical shingle sets are deduplicated.
2. The pigeonhole filter in :mod:`stablemate.llm.segment_index` selects the posting lists that each set must probe.
   Most sets have enough unshared segments to need no probes, and only the rest get deletion neighbourhoods.
3. Each remaining set is verified against one *anchor* from its posting lists. Sets that match the same anchor are
   connected, so a large group of near-duplicates needs no further comparisons within the group.
4. The other candidates are verified in pairs of blocks, and only a spanning forest of their edges is kept.
5. Connected components assign the group ids.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
)

from stablemate.joins import skew_aware_join
from stablemate.llm.arrays import list_lengths, to_list_array, parent_indices
from stablemate.llm.frames import (
    with_joined_columns,
    limit_arrow_batch_size,
    row_key,
    checkpoint_step,
)
from stablemate.llm.segment_index import (
    SizeBands,
    select_cheapest_probes,
    describe_set,
    count_unshared_segments,
    find_shared_posting_lists,
)
from stablemate.llm.words import SHINGLE_WORDS, shingle_sets
from stablemate.operators.network import find_connected_components
from stablemate.sources.scratch import release

# Target upper bounds on the size of a block, and the number of shingles compared per matrix multiplication.
SETS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 1 << 18
SHINGLES_PER_CHUNK = 1 << 12
# Approximate number of blocks that one task compares with a host block before the work is split by salting.
BLOCKS_PER_SALT = 4
# Broadcast up to this many candidate document keys (about 200 bytes each) to avoid shuffling all texts.
BROADCAST_KEYS = 500_000


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.75, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``, and group them.

    A shingle set holds the distinct ``width``-word shingles of ``text`` with A-Z lower-cased. A text with fewer words
    forms a single shingle. Apart from collisions between 64-bit shingle hashes, there are no false positives or false
    negatives. The threshold is inclusive.

    Returns every input row with ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in its connected
    component. A null or blank text has an empty set and matches nothing. A row with a null id also matches nothing
    and gets a null component. Duplicate rows get the same result, and different texts with the same id are matched
    independently. Empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    limit_arrow_batch_size()
    bands = SizeBands(Fraction(threshold).limit_denominator(10_000))
    texts = docs.select(row_key().alias("key"), "text")

    set_summaries = checkpoint_step(
        texts.withColumn("set", describe_set(col("text"), width, bands)).select(
            "key", "set.*"
        )
    )
    distinct_sets = checkpoint_step(
        set_summaries.filter("size > 0 AND key.id IS NOT NULL")
        .groupBy("digest", "second_digest")
        .agg(F.min(struct(col("key").alias("node"), "size", "members")).alias("first"))
        .select("digest", "second_digest", "first.*")
    )
    edges = _build_edges(
        _with_anchors(
            _with_probes(
                _find_candidate_members(texts, distinct_sets, width, bands), bands
            ),
            bands,
        ),
        bands,
    )
    components = find_connected_components(edges).toDF("node", "root")

    digest_roots = skew_aware_join(
        distinct_sets, components, ["node"], "left"
    ).selectExpr("digest", "second_digest", "coalesce(root, node).id AS root_id")
    groups = skew_aware_join(
        set_summaries.drop("members").distinct(),
        digest_roots,
        ["digest", "second_digest"],
        "left",
    )
    return with_joined_columns(
        docs,
        row_key(),
        groups.select("key", "size", "root_id"),
        lambda group: {
            "n_shingles": group["size"],
            "component_id": when(
                group["root_id"] < col("doc_id"), group["root_id"]
            ).otherwise(col("doc_id")),
        },
    )


def _total(df: DataFrame, value: Column) -> int:
    return df.agg(F.sum(value)).first()[0] or 0


def _find_candidate_members(
    texts: DataFrame, distinct_sets: DataFrame, width: int, bands: SizeBands
) -> DataFrame:
    """Return the members that have fewer unshared segments than required ``units``, with their ``shingles``."""
    unshared_counts = count_unshared_segments(
        texts, width, bands, _total(distinct_sets, col("size"))
    )
    candidates = checkpoint_step(
        distinct_sets.select("node", inline("members"))
        .join(unshared_counts, "member", "left")
        .filter("coalesce(free, 0) < units")
        .groupBy("node")
        .agg(collect_list(struct("member", "band")).alias("members"))
    )

    @arrow_udf("array<long>")
    def compute_shingles(batch: pa.Array) -> pa.Array:
        return to_list_array(*shingle_sets(batch, width))

    candidate_keys = (
        broadcast(candidates) if candidates.count() <= BROADCAST_KEYS else candidates
    )
    candidate_texts = (
        texts.toDF("node", "text").join(candidate_keys, "node").dropDuplicates(["node"])
    )
    sets = candidate_texts.select(
        "node", "members", compute_shingles("text").alias("shingles")
    )
    members = checkpoint_step(
        sets.select(
            "node", inline("members"), "shingles", size("shingles").alias("size")
        )
    )
    release(candidates)
    return members


def _with_probes(members: DataFrame, bands: SizeBands) -> DataFrame:
    """Add the posting lists that each member must probe (``probes``) and those that contain it (``postings``).

    A member without probes cannot have a match, so the next step drops it from the index as well.
    """
    hits = find_shared_posting_lists(members, bands, _total(members, col("size")))
    probe_plan = members.join(hits, "member", "left").select(
        "member",
        "node",
        "shingles",
        select_cheapest_probes(col("shingles"), col("band"), col("hits"), bands).alias(
            "probes"
        ),
        array_union(array("band"), coalesce("hits.posting", array())).alias("postings"),
    )
    probe_plan = checkpoint_step(probe_plan)
    release(members)
    return probe_plan


def _with_anchors(probe_plan: DataFrame, bands: SizeBands) -> DataFrame:
    """Add ``anchor``, the smallest member in the probed lists, and ``linked``, whether the pair meets the threshold."""
    members = probe_plan.filter(size("probes") > 0)
    postings = members.select("member", explode("postings").alias("list"))
    probes = members.select("member", explode("probes").alias("list"))
    list_heads = postings.groupBy("list").agg(F.min("member").alias("head"))
    anchors = (
        skew_aware_join(probes, list_heads, ["list"])
        .groupBy("member")
        .agg(F.min(least("head", "member")).alias("anchor"))
    )

    anchor_sets = members.selectExpr(
        "member AS anchor", "node AS anchor_node", "shingles AS anchor_shingles"
    )
    anchor_pairs = skew_aware_join(
        members.join(anchors, "member"), anchor_sets, ["anchor"]
    )
    overlap = size(array_intersect("shingles", "anchor_shingles")).cast("long")
    is_linked = _is_similar(
        overlap,
        size("shingles").cast("long") + size("anchor_shingles"),
        bands.threshold,
    )
    anchored = checkpoint_step(
        anchor_pairs.withColumn("linked", is_linked).drop("anchor_shingles")
    )
    release(probe_plan)
    return anchored


def _is_similar[Counts: (Column, np.ndarray)](
    overlap: Counts, size_sum: Counts, threshold: Fraction
) -> Counts:
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _build_edges(anchored: DataFrame, bands: SizeBands) -> DataFrame:
    """Build edges (``high > low``) that give the same connected components as the full similarity graph.

    A *cluster* is a group of members with the same ``anchor`` and ``linked`` values. It is split into as many
    blocks as its size requires.
    """
    weight = greatest(size("shingles") / SHINGLES_PER_BLOCK, lit(1 / SETS_PER_BLOCK))
    sizes = anchored.groupBy("anchor", "linked").agg(
        F.sum(weight).alias("weight"), count("*").alias("sets")
    )
    clusters = checkpoint_step(
        sizes.selectExpr(
            "anchor", "linked", "struct(weight, anchor, linked, sets) AS cluster"
        )
    )
    members = skew_aware_join(anchored, clusters, ["anchor", "linked"])

    anchor_edges = anchored.filter("linked").selectExpr("node", "anchor_node AS other")
    candidates = checkpoint_step(_candidate_clusters(members))
    edges = _verify_blocks(members, candidates, bands.threshold).union(anchor_edges)
    distinct_edges = checkpoint_step(
        edges.filter("node != other")
        .selectExpr("greatest(node, other) AS high", "least(node, other) AS low")
        .distinct()
    )
    release(anchored, clusters, candidates)
    return distinct_edges


def _candidate_clusters(members: DataFrame) -> DataFrame:
    """Return pairs of clusters that probe each other's posting lists, a necessary condition for similarity.

    The cluster with the greater weight is the ``host`` and the other is the ``guest``.
    """
    probes = members.select(
        col("cluster").alias("prober"), explode("probes").alias("list")
    ).distinct()
    postings = members.select(
        col("cluster").alias("holder"), explode("postings").alias("list")
    ).distinct()
    return (
        probes.join(postings, "list")
        .groupBy(
            greatest("prober", "holder").alias("host"),
            least("prober", "holder").alias("guest"),
        )
        .agg(expr("any(prober <= holder) AND any(prober >= holder) AS mutual"))
        .filter("mutual AND (host != guest OR (NOT host.linked AND host.sets > 1))")
    )


def _verify_blocks(
    members: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare the blocks of candidate cluster pairs and return edges that connect the similar sets.

    A task holds one ``host`` block in memory (the build side) and streams the ``guest`` blocks against it. A host with
    many guests is replicated across several salt values (``lane``), and its guests are distributed among them. Blocks
    are sorted so that a retried task produces the same spanning forest.
    """
    blocks = (
        members.withColumn("part", pmod("member", ceil("cluster.weight")))
        .repartition("cluster", "part")
        .groupBy("cluster", "part")
        .agg(sort_array(collect_list(struct("node", "shingles"))).alias("sets"))
    )
    salt_counts = candidates.groupBy("host").agg(
        ceil(F.sum("guest.weight") / BLOCKS_PER_SALT).alias("lanes")
    )
    comparisons = skew_aware_join(candidates, salt_counts, ["host"]).selectExpr(
        "*", "explode(sequence(0, ceil(host.weight) - 1)) AS part"
    )
    build_side = blocks.toDF("host", "part", "sets").join(salt_counts, "host")
    stream_side = skew_aware_join(
        comparisons, blocks.toDF("guest", "guest_part", "sets"), ["guest"]
    )
    stream_side = stream_side.filter("host != guest OR guest_part <= part")
    salted_blocks = (
        build_side.selectExpr(
            "host",
            "part",
            "explode(sequence(0, lanes - 1)) AS lane",
            "false AS is_guest",
            "sets",
        )
        .union(
            stream_side.selectExpr(
                "host",
                "part",
                "pmod(xxhash64(guest, guest_part), lanes)",
                "true",
                "sets",
            )
        )
        .repartition("host", "part", "lane")
        .sortWithinPartitions("host", "part", "lane", "is_guest")
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        build_block = None
        for batch in batches:
            edges = []
            for is_stream_side, sets in zip(
                batch["is_guest"].to_pylist(), batch["sets"], strict=True
            ):
                if is_stream_side:
                    edges.append(
                        build_block.spanning_links(_Block(sets.values), threshold)
                    )
                else:
                    build_block = _Block(sets.values)
            if edges:
                yield pa.concat_batches(edges)

    schema = members.selectExpr("node", "node AS other").schema.toNullable()
    return salted_blocks.select("is_guest", "sets").mapInArrow(verify_partition, schema)


class _Block:
    """A bounded batch of shingle sets, stored as sorted shingles with the index of the set that each belongs to."""

    def __init__(self, sets: pa.StructArray):
        self.nodes, shingles = sets.flatten()
        self.sizes = list_lengths(shingles)
        shingles = shingles.flatten().to_numpy()
        order = np.argsort(shingles)
        self.shingles, self.owners = shingles[order], parent_indices(self.sizes)[order]

    def spanning_links(self, other: "_Block", threshold: Fraction) -> pa.RecordBatch:
        """Return a spanning forest (fewer edges than sets) that connects all similar pairs between the two blocks."""
        vocabulary = np.unique(
            other.shingles[_search_sorted(self.shingles, other.shingles)[1]]
        )
        overlap = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        for start in range(0, len(vocabulary), SHINGLES_PER_CHUNK):
            chunk = vocabulary[start : start + SHINGLES_PER_CHUNK]
            overlap += (self.incidence(chunk) @ other.incidence(chunk).T).astype(
                np.int64
            )

        left, right = np.nonzero(
            _is_similar(overlap, self.sizes[:, None] + other.sizes, threshold)
        )
        nodes = pa.concat_arrays([self.nodes, other.nodes])
        roots = _find_component_roots(left, right + len(self.sizes), len(nodes))
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        return pa.record_batch(
            {"node": nodes.take(non_roots), "other": nodes.take(roots[non_roots])}
        )

    def incidence(self, chunk: np.ndarray) -> np.ndarray:
        """Build the set-by-shingle incidence matrix for a sorted chunk of shingles."""
        span = slice(
            np.searchsorted(self.shingles, chunk[0]),
            np.searchsorted(self.shingles, chunk[-1], "right"),
        )
        columns, found = _search_sorted(chunk, self.shingles[span])
        matrix = np.zeros((len(self.sizes), len(chunk)), np.float32)
        matrix[self.owners[span][found], columns[found]] = 1
        return matrix


def _search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return indices, sorted_array[indices] == values


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given the edges ``(left[i], right[i])``."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
        roots = roots[roots]
    return roots
