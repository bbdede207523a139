"""Term-at-a-time ranking with accumulator pruning that preserves exact results.

This is the "continue" strategy of Moffat and Zobel (1996), triggered by score bounds (Turtle and
Flood, 1995) instead of a fixed accumulator limit.
"""

from collections.abc import Hashable, Sequence
from typing import NamedTuple

import numpy as np


class Postings(NamedTuple):
    """A term's posting list: ascending document indices, score contributions and their maximum."""

    places: np.ndarray
    gains: np.ndarray
    bound: int


class TopKThresholds:
    """Track each query's top `k` scores across the shards ranked so far."""

    def __init__(self, k: int):
        self._k, self._best = k, {}

    def of(self, query: Hashable) -> int:
        """Return the query's kth-highest score, or 0 if it has fewer than `k` scores."""
        top_scores = self._best.get(query, ())
        return int(top_scores[0]) if len(top_scores) == self._k else 0

    def add(self, query: Hashable, scores: np.ndarray) -> None:
        previous_scores = self._best.get(query, scores[:0])
        self._best[query] = np.sort(np.concatenate([previous_scores, scores]))[
            -self._k :
        ]


class ScoreAccumulators:
    """Partial scores for the documents in one shard, reused across queries."""

    def __init__(self, n_docs: int):
        self._scores = np.zeros(n_docs, np.int64)
        self.created = 0

    def rank(
        self, terms: Sequence[Postings], k: int, floor: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and exact scores of the top `k` documents, including ties.

        `terms` must be ordered rarest first, with positive score contributions. `floor` is a score
        that `k` documents are known to reach elsewhere; documents scoring below it are excluded.
        """
        scores = self._scores
        candidates = np.empty(0, np.intp)
        remaining_bound = total_bound = sum(term.bound for term in terms)
        threshold = floor
        for doc_indices, term_scores, upper_bound in terms:
            if remaining_bound >= threshold:
                # A previously unseen document could still reach the top-k threshold.
                new_candidates = doc_indices[scores[doc_indices] == 0]
                candidates = np.concatenate([candidates, new_candidates])
                self.created += len(new_candidates)
                scores[doc_indices] += term_scores
            else:
                candidates = self._survivors(candidates, threshold - remaining_bound)
                offsets = np.searchsorted(doc_indices[:-1], candidates)
                scores[candidates] += term_scores[offsets] * (
                    doc_indices[offsets] == candidates
                )
            remaining_bound -= upper_bound
            # No partial score can exceed the remaining bound until the processed terms' bound does.
            if len(candidates) >= k and total_bound - remaining_bound > remaining_bound:
                threshold = max(int(np.partition(scores[candidates], -k)[-k]), floor)
        candidates = self._survivors(candidates, threshold)
        top_scores = scores[candidates]
        scores[candidates] = 0
        return candidates, top_scores

    def _survivors(self, candidates: np.ndarray, min_score: int) -> np.ndarray:
        prune_mask = self._scores[candidates] < min_score
        self._scores[candidates[prune_mask]] = 0
        return candidates[~prune_mask]
