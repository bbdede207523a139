"""Exact maximum inner product search by branch and bound over a ball tree (Ram and Gray, 2012)."""

import heapq
from itertools import count

import numpy as np

_NO_ID = np.iinfo(np.int64).max

# An integer score of this magnitude, positive or negative, signals int64 overflow.
OVERFLOW_ID = _NO_ID - 1
_EXACT_IN_DOUBLES = 2.0**52
_EXACT_IN_LONGS = 2.0**62

# Relative padding on each radius, large enough to absorb floating-point rounding error.
_EPSILON = 1e-9


class BallNode:
    """A node bounding vectors within `radius` of `centre`.

    A leaf stores the vectors and their ids; an internal node has two children.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int):
        self.centre = vectors.mean(axis=0)
        offsets = vectors - self.centre
        distances = np.linalg.norm(offsets, axis=1)
        self.reach = distances.max() + np.linalg.norm(self.centre)
        self.radius = distances.max() + _EPSILON * self.reach
        self.children = []
        if len(ids) <= leaf_size:
            self.ids, self.vectors = ids, vectors
            return
        pivot_a = offsets[distances.argmax()]
        pivot_b = offsets[np.linalg.norm(offsets - pivot_a, axis=1).argmax()]
        halves = np.array_split(np.argsort(offsets @ (pivot_a - pivot_b)), 2)
        del offsets, pivot_a, pivot_b
        self.children = [
            BallNode(ids[half], vectors[half], leaf_size) for half in halves
        ]


class TopKSearch:
    """Top-k search for a batch of queries that share one tree traversal.

    `floors` holds each query's pruning threshold: its kth best score so far, initialized from other
    shards' results. A node is visited only for queries whose upper bound meets their threshold.
    """

    def __init__(
        self, ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ):
        self.query_ids = ids
        self.queries = queries
        self.floors = thresholds.copy()
        self.k = k
        self._points = queries.astype(float)
        self._norms = np.linalg.norm(self._points, axis=1)
        self.scores = np.full((len(ids), k), lowest(queries.dtype))
        self.ids = np.full((len(ids), k), _NO_ID)
        self.products = 0

    def run(self, root: BallNode, exclude_self: bool) -> None:
        """Traverse the tree best-first, prioritizing nodes by their highest upper bound."""
        all_queries = np.arange(len(self.queries))
        tiebreak = count()
        heap = [
            (0.0, next(tiebreak), root, all_queries, np.full(len(all_queries), np.inf))
        ]
        while heap:
            *_, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= self.floors[active]]
            if not active.size:
                continue
            if not node.children:
                self._offer(
                    active, node.ids, self._products(active, node), exclude_self
                )
            for child in node.children:
                bounds = (
                    self._points[active] @ child.centre
                    + self._norms[active] * child.radius
                )
                heapq.heappush(
                    heap, (-bounds.max(), next(tiebreak), child, active, bounds)
                )

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, vector id and score of each match."""
        rows, ranks = np.nonzero(self.scores > lowest(self.scores.dtype))
        return self.query_ids[rows], self.ids[rows, ranks], self.scores[rows, ranks]

    def _products(self, active: np.ndarray, leaf: BallNode) -> np.ndarray:
        """Compute inner products between the active queries and the leaf's vectors.

        Integer inputs use the cheapest type guaranteed to be exact: float64, int64 or Python int.
        """
        max_product = self._norms[active].max() * leaf.reach
        if self.queries.dtype.kind != "i" or max_product < _EXACT_IN_DOUBLES:
            return (self._points[active] @ leaf.vectors.T).astype(self.scores.dtype)
        dtype = np.int64 if max_product < _EXACT_IN_LONGS else object
        products = self.queries[active].astype(dtype) @ leaf.vectors.T.astype(dtype)
        return products.clip(-OVERFLOW_ID, OVERFLOW_ID).astype(np.int64)

    def _offer(
        self,
        active: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        exclude_self: bool,
    ) -> None:
        self.products += scores.size
        is_candidate = scores >= self.floors[active, None]
        if exclude_self:
            is_candidate &= self.query_ids[active, None] != ids
        rows, columns = np.nonzero(is_candidate)
        changed = active[np.unique(rows)]
        query_indices = np.concatenate([active[rows], np.repeat(changed, self.k)])
        scores = np.concatenate([scores[rows, columns], self.scores[changed].ravel()])
        ids = np.concatenate([ids[columns], self.ids[changed].ravel()])

        order = np.lexsort([ids, -scores, query_indices])
        top_k = order[
            np.searchsorted(query_indices[order], changed)[:, None] + np.arange(self.k)
        ]
        self.scores[changed], self.ids[changed] = scores[top_k], ids[top_k]
        self.floors[changed] = np.maximum(
            self.floors[changed], self.scores[changed, -1]
        )


def lowest(dtype: np.dtype) -> int | float:
    """Return a sentinel lower than any valid score of this dtype."""
    return -_NO_ID if dtype.kind == "i" else -np.inf
