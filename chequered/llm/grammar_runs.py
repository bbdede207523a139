"""Find maximal repetitions (runs) in sequences using their Re-Pair grammar.

Each run has one lowest derivation tree node that fully contains it, and it crosses that node's
boundary. It is therefore enough to search each rule once around its boundary (Main and Lorentz,
1984), regardless of where or how often the rule is used. Lower nodes yield truncated fragments of
the same run, which are merged.
"""

from typing import NamedTuple, Self

import numpy as np

from chequered.llm import arrays
from chequered.llm.re_pair import Grammar, build_re_pair_grammar

_WORDS_PER_BATCH = 1 << 18


class PeriodicRuns(NamedTuple):
    """Half-open spans [`starts`, `ends`) in which words `periods` apart are equal."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        return PeriodicRuns(*(column[indices] for column in self))


class LceIndex:
    """Longest common extension (LCE) index, using exact ranks for spans of 1, 2, 4, ... words."""

    def __init__(self, words: np.ndarray, max_length: int):
        self._names = [words.astype(np.int32)]
        while 2 * (half := 1 << len(self._names) - 1) <= max_length:
            ranks = self._names[-1].astype(np.int64)
            unique_pairs, next_ranks = np.unique(
                ranks[:-half] << 32 | ranks[half:], return_inverse=True
            )
            if len(unique_pairs) == len(next_ranks):
                break
            self._names.append(next_ranks.astype(np.int32))

    def agree(self, left: np.ndarray, right: np.ndarray, level: int = 0) -> np.ndarray:
        ranks = self._names[level]
        return ranks.take(left, mode="clip") == ranks.take(right, mode="clip")

    def measure(
        self,
        left: np.ndarray,
        right: np.ndarray,
        max_lengths: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        lengths = np.zeros(len(left), np.int64)
        for level in reversed(range(len(self._names))):
            extended = lengths + (1 << level)
            offset = -extended if backwards else lengths
            can_extend = (extended <= max_lengths) & self.agree(
                left + offset, right + offset, level
            )
            lengths = np.where(can_extend, extended, lengths)
        return lengths


def find_runs(words: np.ndarray, bounds: np.ndarray, min_length: int) -> PeriodicRuns:
    """Find all runs of at least two periods and `min_length` words, sorted by start, then period."""
    grammar = build_re_pair_grammar(words, bounds)
    lce_index = LceIndex(words, np.diff(bounds).max(initial=0))
    rule_lengths = grammar.ends - grammar.starts
    long_rules = np.flatnonzero(rule_lengths >= min_length)
    run_batches = [
        _find_crossing_runs(grammar, long_rules[batch], lce_index, min_length)
        for batch in arrays.iter_slices_by_size(
            rule_lengths[long_rules], _WORDS_PER_BATCH
        )
    ]
    rules, *runs = np.concatenate(run_batches, axis=1)
    return _merge_runs(
        _expand_rule_runs(grammar, rules, PeriodicRuns(*runs)), len(words)
    )


def _find_crossing_runs(
    grammar: Grammar, rules: np.ndarray, lce_index: LceIndex, min_length: int
) -> np.ndarray:
    """Return rows of rule, start, end and smallest period, with offsets relative to the rule.

    A run that crosses the boundary has a full period on one side, which is compared with the next.
    """
    rule_start = grammar.starts[rules]
    boundary = grammar.boundaries[rules]
    rule_end = grammar.ends[rules]
    max_period = (rule_end - rule_start) // 2
    counts = np.minimum(
        [boundary - rule_start, rule_end - boundary], max_period
    ).ravel()
    on_right, rule = np.divmod(
        arrays.offsets_to_row_indices(arrays.sizes_to_offsets(counts)),
        max(len(rules), 1),
    )
    period = arrays.concat_ranges(1, counts)
    right = boundary[rule] + on_right * period
    left = right - period

    is_candidate = lce_index.agree(left, right) | lce_index.agree(left - 1, right - 1)
    rule, period, left, right = (
        column[is_candidate] for column in (rule, period, left, right)
    )
    start = left - lce_index.measure(
        left, right, left - rule_start[rule], backwards=True
    )
    end = right + lce_index.measure(left, right, rule_end[rule] - right)

    crosses_boundary = (start < boundary[rule]) & (boundary[rule] < end)
    runs = np.stack(
        [rules[rule], start - rule_start[rule], end - rule_start[rule], period]
    )
    runs = runs[
        :, crosses_boundary & (end - start >= np.maximum(2 * period, min_length))
    ]
    runs = runs[:, np.lexsort(runs[::-1])]
    # Deduplicate, since multiples of the smallest period produce the same span.
    return runs[:, np.diff(runs[:3], prepend=-1).any(axis=0)]


def _expand_rule_runs(
    grammar: Grammar, rules: np.ndarray, runs: PeriodicRuns
) -> PeriodicRuns:
    """Map each run to its absolute position at every use of its rule. `rules` must be sorted."""
    runs_per_rule = np.bincount(rules, minlength=len(grammar.starts))
    counts = runs_per_rule[grammar.uses]
    runs = runs.take(
        arrays.concat_ranges(
            arrays.sizes_to_offsets(runs_per_rule)[grammar.uses], counts
        )
    )
    offsets = np.repeat(grammar.used_at, counts)
    return PeriodicRuns(runs.starts + offsets, runs.ends + offsets, runs.periods)


def _merge_runs(fragments: PeriodicRuns, n_words: int) -> PeriodicRuns:
    """Merge fragments that have the same period and overlap by at least that period."""
    starts, ends, periods = fragments.take(
        np.lexsort([fragments.starts, fragments.periods])
    )
    period_offsets = periods * (n_words + 1)
    merge_limits = np.maximum.accumulate(period_offsets + ends - periods)
    group_starts = np.flatnonzero(
        period_offsets + starts > np.append(-1, merge_limits)[:-1]
    )
    runs = PeriodicRuns(
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
        periods[group_starts],
    )
    return runs.take(np.lexsort([runs.periods, runs.starts]))
