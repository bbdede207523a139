"""An FM-index of one shard's word sequences (Ferragina and Manzini, 2000).

The index stores neither the text nor its suffix array. Matching statistics use backward search,
moving to the parent LCP interval when a match cannot be extended (Ohlebusch et al., 2010). The
search is vectorized with NumPy, so all query sequences advance together.
"""

import numpy as np

from chequered.llm import arrays

_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(64)], np.uint64)


class WaveletTree:
    """A pointerless, level-wise wavelet tree using log2(alphabet size) packed bits per symbol.

    Levels run from the least to the most significant bit, so the leaves are in symbol order.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in range(int(symbols.max(initial=0)).bit_length()):
            bits = (symbols & (1 << level)).astype(bool)
            padded = np.pad(bits, (0, 64 - len(bits) % 64))
            words = np.packbits(padded, bitorder="little").view("<u8")
            ones_before = arrays.sizes_to_offsets(np.bitwise_count(words)).astype(
                np.int32
            )
            self.levels.append((words, ones_before, len(bits) - ones_before[-1]))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: count all smaller symbols, plus equal ones before each position."""
        for level, (words, ones_before, zeros) in enumerate(self.levels):
            word = positions >> 6
            ones = ones_before[word] + np.bitwise_count(
                words[word] & _LOW_BIT_MASKS[positions & 63]
            )
            positions = np.where(symbols & (1 << level), zeros + ones, positions - ones)
        return positions


class MinSegmentTree:
    """A segment tree for next-smaller-value queries. Positions past the end are below any limit."""

    def __init__(self, values: np.ndarray):
        self.leaves = 1 << len(values).bit_length()
        self.nodes = np.full(
            2 * self.leaves, -1, np.min_scalar_type(-1 - values.max(initial=0))
        )
        self.nodes[self.leaves : self.leaves + len(values)] = values
        width = self.leaves
        while width > 1:
            level = self.nodes[width : 2 * width]
            self.nodes[width // 2 : width] = np.minimum(level[::2], level[1::2])
            width //= 2

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self.nodes[self.leaves + positions]

    def next_below(self, positions: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return the first index at or after each position whose value is below its limit."""
        nodes = positions + self.leaves
        active = np.flatnonzero(self.nodes[nodes] >= limits)
        while active.size:
            right = nodes[active] + 1
            nodes[active] = ancestor = right // (right & -right)
            active = active[self.nodes[ancestor] >= limits[active]]
        active = np.flatnonzero(nodes < self.leaves)
        while active.size:
            left = 2 * nodes[active]
            nodes[active] = child = left + (self.nodes[left] >= limits[active])
            active = active[child < self.leaves]
        return nodes - self.leaves


class FMIndex:
    """An index of ranked sequences of positive symbols. Searches can be limited to lower ranks."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, ranks: np.ndarray):
        text = np.insert(symbols, offsets[1:], 0)
        suffixes, lcp = _build_suffix_and_lcp_arrays(text)
        self.size = len(text)
        self.largest_symbol = text.max(initial=0)
        self.transform = WaveletTree(text[suffixes - 1])
        self.ranks = MinSegmentTree(np.repeat(ranks, np.diff(offsets) + 1)[suffixes])
        lcp = np.pad(lcp, 1)
        self.shared = MinSegmentTree(lcp)
        self.shared_backwards = MinSegmentTree(lcp[::-1])

    def matching_statistics(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        rank_limits: np.ndarray,
        min_length: int = 0,
    ) -> np.ndarray:
        """Return each position's longest match length in sequences ranked below `rank_limits`.

        A search stops once it can no longer reach `min_length`, so shorter matches may report 0.
        """
        lengths = np.zeros(len(symbols), np.int32)
        zeros = np.zeros(len(rank_limits), np.int64)
        state = np.stack(
            [offsets[:-1], offsets[1:], rank_limits, zeros, zeros, zeros + self.size]
        )
        while True:
            start, end, _, match_length = state[:4]
            state = state[:, (end > start) & (end - start + match_length >= min_length)]
            if not state.size:
                return lengths
            _, end, limit, match_length = state[:4]
            interval, symbol = state[4:], symbols[end - 1]

            low, high = narrowed = self.transform.sorted_place(symbol, interval)
            extends = (low < high) & (symbol <= self.largest_symbol)
            extends[extends] = (
                self.ranks.next_below(low[extends], limit[extends]) < high[extends]
            )
            np.copyto(interval, narrowed, where=extends)
            match_length += extends

            advances = extends | (match_length == 0)
            end -= advances
            lengths[end[advances]] = match_length[advances]
            match_length[~advances], interval[:, ~advances] = self._shorten(
                *interval[:, ~advances]
            )

    def _shorten(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix length and bounds of each match's parent LCP interval."""
        length = np.maximum(self.shared.at(low), self.shared.at(high))
        interval = np.tile([[0], [self.size]], len(length))
        non_root = np.flatnonzero(length)
        from_end = self.shared_backwards.next_below(
            self.size - low[non_root], length[non_root]
        )
        interval[0, non_root] = self.size - from_end
        interval[1, non_root] = self.shared.next_below(high[non_root], length[non_root])
        return length, interval


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and LCP arrays by prefix doubling. Each zero is a unique terminator."""
    is_terminator = text == 0
    keys = np.where(is_terminator, np.cumsum(is_terminator), text + np.int64(len(text)))
    suffixes, ranks = np.arange(len(text)), []
    while True:
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        classes = np.cumsum(np.diff(keys, prepend=-1) != 0)
        if not len(text) or classes[-1] == len(text):
            break
        rank = np.empty(len(text), np.int32)
        rank[suffixes] = classes
        keys = (classes << 32) + rank.take(suffixes + (1 << len(ranks)), mode="clip")
        ranks.append(rank)

    left = suffixes[:-1].copy()
    right = suffixes[1:].copy()
    for level, rank in reversed(list(enumerate(ranks))):
        step = (rank[left] == rank[right]) * (1 << level)
        left += step
        right += step
    return suffixes, left - suffixes[:-1]
