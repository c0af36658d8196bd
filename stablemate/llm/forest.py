"""A forest of random-projection trees over one shard of vectors, searched through a single priority queue."""

import heapq
import math
from collections.abc import Iterator
from itertools import islice

import numpy as np


class RandomProjectionForest:
    """Approximate nearest-neighbour index built from random-projection trees.

    Each node projects its vectors onto the line through two of them, sampled at random, and splits at the median.
    Splitting by rank limits every leaf to ``leaf_size`` rows even if all vectors are identical, and drops no rows.
    A tree's root is node 1, and the children of node n are 2n and 2n + 1.
    """

    def __init__(
        self, vectors: np.ndarray, trees: int, leaf_size: int, rng: np.random.Generator
    ):
        self._vectors = vectors
        self._first_leaf = 1 << (math.ceil(len(vectors) / leaf_size) - 1).bit_length()
        self._directions = np.zeros((trees, self._first_leaf, vectors.shape[1]))
        self._borders = np.zeros((trees, self._first_leaf))
        self._leaves = [self._grow(tree, rng) for tree in range(trees)]

    def _grow(self, tree: int, rng: np.random.Generator) -> dict[int, np.ndarray]:
        rows_by_node = {1: np.arange(len(self._vectors))}
        for node in range(1, self._first_leaf):
            rows = rows_by_node.pop(node)
            pivot_a, pivot_b = self._vectors[rng.choice(rows, 2, replace=False)]
            direction = (pivot_a - pivot_b) / (np.linalg.norm(pivot_a - pivot_b) or 1)
            projections = self._vectors[rows] @ direction
            mid = len(rows) // 2
            order = np.argpartition(projections, [mid - 1, mid])
            self._directions[tree, node] = direction
            self._borders[tree, node] = projections[order[mid - 1 : mid + 1]].mean()
            rows_by_node[2 * node], rows_by_node[2 * node + 1] = (
                rows[order[:mid]],
                rows[order[mid:]],
            )
        return rows_by_node

    def leaves_near(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each leaf's row indices across all trees, ordered by the sum of squared margins crossed to reach it."""
        queue = [(0.0, tree, 1) for tree in range(len(self._leaves))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < self._first_leaf:
                margin = float(
                    self._directions[tree, node] @ query - self._borders[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield self._leaves[tree][node]

    def candidates(self, query: np.ndarray, num_leaves: int) -> np.ndarray:
        """Return the distinct row indices in the ``num_leaves`` leaves closest to the query."""
        is_candidate = np.zeros(len(self._vectors), bool)
        is_candidate[
            np.concatenate(list(islice(self.leaves_near(query), num_leaves)))
        ] = True
        return np.flatnonzero(is_candidate)

    def leaves_for_recall(self, recall: float, k: int, query_rows: np.ndarray) -> int:
        """Return the number of leaves to visit to reach the target recall@k on ``query_rows``.

        The true nearest neighbours are computed by brute force.
        """
        leaves_needed = []
        for query_row in query_rows:
            distances = euclidean_distances(self._vectors[query_row], self._vectors)
            missing = set(np.argsort(distances)[: k + 1].tolist()) - {query_row}
            for num_visited, rows in enumerate(
                self.leaves_near(self._vectors[query_row]), 1
            ):
                found = missing.intersection(rows.tolist())
                leaves_needed += [num_visited] * len(found)
                missing -= found
                if not missing:
                    break
        return math.ceil(np.quantile(leaves_needed, recall)) if leaves_needed else 1


def euclidean_distances(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances from element-wise differences, which preserves precision for very close vectors."""
    differences = vectors - query
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))
