"""Batch construction of Re-Pair grammars (Larsson and Moffat, 2000) over word id sequences.

Re-Pair replaces the most frequent adjacent pair with a new symbol until no pair repeats. Here each
pass also replaces any other repeated pair that is more frequent than the two it overlaps, so the
cost is a few array operations per grammar level rather than per rule. The remaining symbols of each
sequence are then merged pairwise, which gives every rule exactly one boundary.
"""

from typing import NamedTuple

import numpy as np

from chequered.llm import arrays


class Grammar(NamedTuple):
    """A binary grammar. Rule `r` expands to the words from `starts[r]` up to `ends[r]`, split at
    `boundaries[r]`. In the derivation trees, rule `uses[i]` starts at word offset `used_at[i]`.
    """

    starts: np.ndarray
    boundaries: np.ndarray
    ends: np.ndarray
    uses: np.ndarray
    used_at: np.ndarray


def build_re_pair_grammar(word_ids: np.ndarray, offsets: np.ndarray) -> Grammar:
    """Build a single grammar for all sequences, so that common content shares a rule."""
    symbols, symbol_offsets, row_indices = (
        word_ids.copy(),
        np.arange(len(word_ids) + 1),
        arrays.offsets_to_row_indices(offsets),
    )
    vocab_size = word_ids.max(initial=0) + 1
    n_rules = 0
    levels = [Grammar(*[np.empty(0, np.int64)] * len(Grammar._fields))]
    has_repeats = True
    while (same_row := row_indices[:-1] == row_indices[1:]).any():
        pairs = symbols[:-1] << 32 | symbols[1:]
        if has_repeats:
            selected = _select_frequent_pairs(
                pairs, same_row, symbols[:-1] == symbols[1:]
            )
            has_repeats = selected.size > 0
        if not has_repeats:
            selected = np.flatnonzero(_select_alternate_positions(same_row))

        _, first_indices, rule_ids = np.unique(
            pairs[selected], return_index=True, return_inverse=True
        )
        positions = selected[first_indices]
        rule_ids += n_rules
        levels.append(
            Grammar(
                symbol_offsets[positions],
                symbol_offsets[positions + 1],
                symbol_offsets[positions + 2],
                rule_ids,
                symbol_offsets[selected],
            )
        )
        n_rules += len(positions)
        symbols[selected] = vocab_size + rule_ids
        symbols, symbol_offsets, row_indices = (
            np.delete(column, selected + 1)
            for column in (symbols, symbol_offsets, row_indices)
        )
    return Grammar(*map(np.concatenate, zip(*levels, strict=True)))


def _select_frequent_pairs(
    pairs: np.ndarray, same_row: np.ndarray, same_symbol: np.ndarray
) -> np.ndarray:
    """Locate pairs that are local frequency maxima at least twice, breaking ties by hash."""
    positions = np.flatnonzero(
        same_row & ~same_symbol | _select_alternate_positions(same_row & same_symbol)
    )
    unique_pairs, pair_ids, counts = np.unique(
        pairs[positions], return_inverse=True, return_counts=True
    )
    ranks = np.zeros(len(pairs) + 2, np.int64)
    ranks[positions + 1] = (
        counts << 32 | (arrays.mix64(unique_pairs.view(np.uint64)) >> 32).astype(int)
    )[pair_ids]
    is_local_max = (ranks[positions + 1] > ranks[positions]) & (
        ranks[positions + 1] >= ranks[positions + 2]
    )
    return positions[
        is_local_max
        & (
            np.bincount(pair_ids[is_local_max], minlength=len(unique_pairs))[pair_ids]
            > 1
        )
    ]


def _select_alternate_positions(mask: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first, third, fifth and so on of each run of true values."""
    positions = np.arange(len(mask))
    last_gap = np.maximum.accumulate(np.where(mask, -1, positions))
    return (positions - last_gap) % 2 == 1
