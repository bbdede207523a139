"""Match texts against a suffix automaton of benchmark items within a single task."""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chequered.llm import arrays
from chequered.llm.frames import SPANS_TYPE, merge_spans
from chequered.llm.suffix_automaton import SuffixAutomaton

# Tables for `bytes.translate`: one lowercases A-Z, the other flags alphanumeric and non-ASCII bytes.
_LOWERCASE_TABLE = bytes(range(256)).lower()
WORD_BYTE_TABLE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

MATCH_SCHEMA = f"item_ids array<string>, removed_spans {SPANS_TYPE}"
_PREFILTER_NGRAM_SIZE = 3


class Match(NamedTuple):
    """The IDs of the items with a matching window in a text, and the spans those windows cover."""

    item_ids: list[str]
    spans: list[tuple[int, int]]


@dataclass(frozen=True)
class MatchThresholds:
    """A match must span at least `words` words or the fraction `coverage` of its item."""

    words: int = 10
    coverage: float = 1.0

    def window(self, item_length: int) -> int:
        return max(1, min(self.words, math.ceil(self.coverage * item_length)))


class ItemMatcher:
    """A suffix automaton over items, with one output (a *mark*) per distinct window at its end state.

    Each mark stores its item list once. Scanning records only marks and resolves them to items at
    the end of the text, so hitting a window shared by thousands of items costs no more than hitting
    any other.
    """

    def __init__(self, items: pa.Table, thresholds: MatchThresholds):
        data, words, hashes = tokenize_and_hash(items["text"])
        tokens, self._spellings = arrays.dictionary_encode_words(data, words)
        token_hashes = hashes[np.unique(tokens, return_index=True)[1]]
        self._known = arrays.HashSet.of(token_hashes)
        self._token_at = np.argsort(token_hashes)
        item_slices = [slice(*pair) for pair in pairwise(words.bounds.tolist())]
        self.automaton = SuffixAutomaton(
            tokens[item_slice].tolist() for item_slice in item_slices
        )

        self.item_ids = items["item_id"].to_pylist()
        marks = [np.empty((0, 3), np.int32)]
        ngrams_by_size = defaultdict(list)
        for item_index, item_slice in enumerate(item_slices):
            if item_tokens := tokens[item_slice].tolist():
                window_size = thresholds.window(len(item_tokens))
                states = set(self.automaton.windows(item_tokens, window_size))
                marks.append(
                    np.array(
                        [(state, window_size, item_index) for state in states], np.int32
                    )
                )
                size = min(window_size, _PREFILTER_NGRAM_SIZE)
                ngrams_by_size[size].append(
                    arrays.hash_ngrams(hashes[item_slice], size)
                )
        self.cues = {
            size: arrays.HashSet.of(np.concatenate(ngrams))
            for size, ngrams in ngrams_by_size.items()
        }
        self._index_marks(np.concatenate(marks))

    def matches(self, texts: pa.Array) -> tuple[list[Match], arrays.WordSpans]:
        """Return a `Match` for each text, along with the word spans of all texts."""
        data, words, hashes = tokenize_and_hash(texts)
        marks_by_row = defaultdict(set)
        spans_by_row = defaultdict(list)
        for row, start, tokens in self._cued_runs(data, words, hashes):
            for position, (state, length) in enumerate(
                self.automaton.stream(tokens), start + 1
            ):
                for mark, window_size in self._marks_ending(state, length):
                    marks_by_row[row].add(mark)
                    spans_by_row[row].append((position - window_size, position))
        results = [Match([], [])] * len(texts)
        for row, marks in marks_by_row.items():
            results[row] = Match(self._ids_of(marks), merge_spans(spans_by_row[row]))
        return results, words

    def _index_marks(self, entries: np.ndarray) -> None:
        """Index marks by state and items by mark, given (state, window size, item) rows.

        Also precompute each state's nearest marked state along its suffix links.
        """
        entries = entries[np.lexsort(entries.T[::-1])]
        mark_starts = np.flatnonzero(
            np.diff(entries[:, :2], axis=0, prepend=-1).any(axis=1)
        )
        self._items, self._sizes = entries[:, 2].copy(), entries[mark_starts, 1]
        self._item_bounds = np.append(mark_starts, len(entries)).astype(np.int32)

        suffix_links = np.maximum(self.automaton.links, 0)
        states = np.arange(len(suffix_links) + 1, dtype=np.int32)
        self._mark_bounds = np.searchsorted(entries[mark_starts, 0], states).astype(
            np.int32
        )
        nearest = np.where(np.diff(self._mark_bounds), states[:-1], suffix_links)
        while not np.array_equal(nearest, nearest[nearest]):
            nearest = nearest[nearest]
        self._nearest_marked = nearest

    def _marks_ending(self, state: int, match_length: int) -> Iterator[tuple[int, int]]:
        """Yield (mark, window size) for the windows ending at `state`, at most one per size."""
        while state := self._nearest_marked[state]:
            for mark in range(self._mark_bounds[state], self._mark_bounds[state + 1]):
                if (window_size := int(self._sizes[mark])) <= match_length:
                    yield mark, window_size
            state = self.automaton.links[state]

    def _ids_of(self, marks: set[int]) -> list[str]:
        marks = np.fromiter(marks, int)
        starts = self._item_bounds[marks]
        ends = self._item_bounds[marks + 1]
        item_indices = np.unique(
            self._items[arrays.concat_ranges(starts, ends - starts)]
        )
        return sorted(
            {self.item_ids[item_index] for item_index in item_indices.tolist()}
        )

    def _cued_runs(
        self, data: np.ndarray, words: arrays.WordSpans, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (row, start, tokens) for each span covered by the items' prefilter n-grams.

        Windows can only match within these spans. Out-of-vocabulary words map to token -1.
        """
        is_candidate = np.zeros(len(hashes), bool)
        for size, ngrams in self.cues.items():
            starts, _ = ngrams.find(arrays.hash_ngrams(hashes, size))
            is_candidate[starts[:, None] + np.arange(size)] = True

        hits, hash_indices = self._known.find(hashes[is_candidate])
        hits = np.flatnonzero(is_candidate)[hits]
        token_ids = self._token_at[hash_indices]
        hit_words = arrays.extract_spans(data, words.starts[hits], words.ends[hits])
        tokens = np.full(len(hashes), -1)
        tokens[hits] = np.where(
            pc.equal(hit_words, self._spellings.take(token_ids)), token_ids, -1
        )
        for row, start, end in np.column_stack(
            arrays.find_true_runs(is_candidate, words.bounds)
        ).tolist():
            yield row, start, tokens[
                words.bounds[row] + start : words.bounds[row] + end
            ].tolist()


def tokenize_and_hash(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, arrays.WordSpans, np.ndarray]:
    """Return the lowercased bytes, their word spans and a hash of each word."""
    data, bounds = arrays.pack_texts(texts)
    data = arrays.translate(data, _LOWERCASE_TABLE)
    words = arrays.find_words(arrays.PackedTexts(data, bounds), WORD_BYTE_TABLE)
    return data, words, arrays.hash_spans(data, words.starts, words.ends)
