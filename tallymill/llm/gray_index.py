"""A hierarchical index for Hamming distance search over 64-bit fingerprints.

Neighbours in Gray code order share many bits. Each node of a binary tree over that order stores the
bits that are common to all its leaves and not stored by an ancestor. A search accumulates Hamming
distance as it descends, and prunes a subtree as soon as the distance exceeds the limit.
"""

from collections.abc import Iterator

import numpy as np

_SEARCH_BATCH_SIZE = 512


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return each code's rank in the reflected Gray code sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> shift
    return ranks


class GrayIndex:
    """Index of unsigned fingerprints, sorted by bucket and Gray rank. Comparisons never cross buckets."""

    def __init__(self, buckets: np.ndarray, fingerprints: np.ndarray):
        order = np.lexsort((gray_rank(fingerprints), buckets))
        self.leaves = fingerprints[order]
        buckets = buckets[order]
        self._bucket_ends = np.searchsorted(buckets, buckets, side="right")
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        patterns = np.pad(
            self.leaves,
            (0, (1 << (self.leaves.size - 1).bit_length()) - self.leaves.size),
            "edge",
        )
        masks = ~np.zeros_like(patterns)
        while patterns.size > 1:
            parent_masks = masks[::2] & masks[1::2] & ~(patterns[::2] ^ patterns[1::2])
            self._levels.append((masks & ~parent_masks.repeat(2), patterns))
            masks, patterns = parent_masks, patterns[::2]
        self._levels.append((masks, patterns))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of leaf index pairs (i < j) that share a bucket and differ in at most `max_distance` bits."""
        with_successors = np.flatnonzero(
            self._bucket_ends > np.arange(self.leaves.size) + 1
        )
        for start in range(0, with_successors.size, _SEARCH_BATCH_SIZE):
            yield self._search(
                with_successors[start : start + _SEARCH_BATCH_SIZE], max_distance
            )

    def spanning_links(self, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Return at most one edge per fingerprint, preserving the connected components of `close_pairs`."""
        roots = np.arange(self.leaves.size)
        for left, right in self.close_pairs(max_distance):
            while (is_disjoint := roots[left] != roots[right]).any():
                left = roots[left[is_disjoint]]
                right = roots[right[is_disjoint]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while ((grandparents := roots[roots]) != roots).any():
                    roots = grandparents
        non_roots = np.flatnonzero(roots != np.arange(roots.size))
        return self.leaves[non_roots], self.leaves[roots[non_roots]]

    def _search(
        self, queries: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.zeros_like(queries)
        distances = np.zeros(queries.size, np.uint8)
        for height, (masks, patterns) in reversed(list(enumerate(self._levels))):
            distances = distances + np.bitwise_count(
                (self.leaves[queries] ^ patterns[nodes]) & masks[nodes]
            )
            in_range = (((nodes + 1) << height) > queries + 1) & (
                (nodes << height) < self._bucket_ends[queries]
            )
            candidates = np.flatnonzero(in_range & (distances <= max_distance))
            queries = queries[candidates]
            nodes = nodes[candidates]
            distances = distances[candidates]
            if height:
                queries = np.tile(queries, 2)
                distances = np.tile(distances, 2)
                nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
        return queries, nodes
