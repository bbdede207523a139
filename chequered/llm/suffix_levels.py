"""Incremental in-memory suffix arrays using the logarithmic method (Bentley and Saxe, 1980)."""

import numpy as np
import pyarrow as pa

from chequered.llm import arrays

_SCAN_STEP = 1 << 12


def search_shard(
    min_bytes: int, batch_size: int, passages: pa.Array, _: np.ndarray
) -> np.ndarray:
    """Flag duplicate windows, `batch_size` at a time. Implements `passages.ShardSearch`."""
    data, bounds = arrays.pack_texts(passages)
    positions = arrays.concat_ranges(bounds[:-1], np.diff(bounds) - min_bytes + 1)
    index = SuffixLevels(data, min_bytes)
    batches = np.split(positions, range(batch_size, len(positions), batch_size))
    return np.concatenate([index.add(batch) for batch in batches])


class SuffixLevels:
    """Suffix arrays of 1, 2, 4, ... batches of positions in `data`, sorted by `depth`-byte prefix.

    Suffixes with the same prefix are stored once. Each takes part in O(log(batches)) merges.
    """

    def __init__(self, data: np.ndarray, depth: int):
        self._prefixes = np.ndarray(
            len(data) - depth + 1, f"S{depth}", data, strides=(1,)
        )
        self.levels: dict[int, np.ndarray] = {}

    def add(self, positions: np.ndarray) -> np.ndarray:
        """Index a batch and return a mask of the suffixes whose prefix has already been seen."""
        prefixes = self._prefixes[positions]
        order = np.argsort(prefixes, kind="stable")
        prefixes = prefixes[order]
        matched = np.zeros(len(order), bool)
        matched[1:] = prefixes[1:] == prefixes[:-1]
        for level in self.levels.values():
            matched |= self._merge_scan(level, prefixes)[1]

        unmatched_indices = order[~matched]
        suffixes = positions[unmatched_indices]
        n_batches = 1
        while n_batches in self.levels:
            suffixes = self._merge(self.levels.pop(n_batches), suffixes)
            n_batches = 2 * n_batches
        self.levels[n_batches] = suffixes

        is_duplicate = np.ones(len(order), bool)
        is_duplicate[unmatched_indices] = False
        return is_duplicate

    def _merge_scan(
        self, level: np.ndarray, prefixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge-scan sorted `prefixes` against `level`; return insertion points and a match mask."""
        insert_at = np.full(len(prefixes), len(level))
        found = np.zeros(len(prefixes), bool)
        n_processed = 0
        for start in range(0, len(level), _SCAN_STEP):
            if n_processed == len(prefixes):
                break
            block = self._prefixes[level[start : start + _SCAN_STEP]]
            chunk = slice(
                n_processed, np.searchsorted(prefixes, block[-1:], "right")[0]
            )
            offsets = np.searchsorted(block, prefixes[chunk])
            insert_at[chunk], found[chunk] = (
                start + offsets,
                block[offsets] == prefixes[chunk],
            )
            n_processed = chunk.stop
        return insert_at, found

    def _merge(self, older: np.ndarray, newer: np.ndarray) -> np.ndarray:
        insert_at = np.empty(len(newer), np.int64)
        offset = 0
        for start in range(0, len(newer), 16 * _SCAN_STEP):
            chunk = slice(start, start + 16 * _SCAN_STEP)
            insert_at[chunk] = (
                offset
                + self._merge_scan(older[offset:], self._prefixes[newer[chunk]])[0]
            )
            offset = insert_at[chunk][-1]
        return np.insert(older, insert_at, newer)
