"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), built and searched by level."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from feedweir.llm.texts import concat_ranges

# Hamming distances range from 0 to 64.
_NUM_DISTANCES = 65


@dataclass(frozen=True)
class BKTree:
    """A BK-tree stored in breadth-first order. Each node has at most one child per distance.

    Node 0 is the root. ``edges[i]`` leads to node ``i + 1`` and is ``parent * 65 + distance``, so
    the edges are sorted, and a node's children within a range of distances are contiguous.
    """

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> BKTree:
        """Build a tree from one or more distinct fingerprints, inserted in the order given."""
        values = fingerprints[:1]
        edges = np.empty(0, np.int64)
        pending = fingerprints[1:]
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_keys = parents * _NUM_DISTANCES + hamming(pending, values[parents])
            new_edges, first_indices, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(values) + inverse, first_indices)
            values = np.append(values, pending[first_indices])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first_indices)
        return cls(values, edges)

    @classmethod
    def from_bytes(cls, content: bytes) -> BKTree:
        return cls(*np.array_split(np.frombuffer(content, "<i8"), 2))

    def to_bytes(self) -> bytes:
        return np.concatenate([self.values, self.edges]).astype("<i8").tobytes()

    def search(self, queries: np.ndarray, radius: int) -> Iterator[np.ndarray]:
        """Yield (query, stored value) pairs at most ``radius`` bits apart, one array per level.

        By the triangle inequality, a query at distance d from a node can only have matches in
        subtrees whose edge distance is between d - radius and d + radius.
        """
        nodes = np.zeros(len(queries), np.int64)
        while len(queries):
            distances = hamming(queries, self.values[nodes])
            is_match = distances <= radius
            yield np.column_stack([queries[is_match], self.values[nodes[is_match]]])
            lower_bounds = nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            upper_bounds = nodes * _NUM_DISTANCES + np.minimum(
                distances + radius + 1, _NUM_DISTANCES
            )
            starts = np.searchsorted(self.edges, lower_bounds)
            counts = np.searchsorted(self.edges, upper_bounds) - starts
            queries = np.repeat(queries, counts)
            nodes = concat_ranges(starts, counts) + 1


def hamming(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between signed 64-bit fingerprints."""
    return np.bitwise_count((one ^ other).view(np.uint64)).astype(np.int64)
