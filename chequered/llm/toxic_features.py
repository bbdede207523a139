"""Dense features for text toxicity classification.

Whole-text rates fall as a text grows, so padding could hide abusive content. Each abuse signal is
therefore also measured by its maximum count over sliding windows of words.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chequered.llm import arrays

# Common English insults that seed the lexicon before any terms are learned from labeled data.
SEED_WORDS = (
    "asshole bastard bitch cretin dumbass fuck fucking idiot imbecile jackass jerk loser moron "
    "scum scumbag shithead slut stupid whore"
).split()

WINDOW_SIZES = (32, 128, 512)

# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON_PRONOUNS = (
    "you your yours yourself u du dich dir dein euch tu toi vous tú usted eres".split()
)

# Leetspeak digits and symbols, and the letters they replace.
_STAND_INS, _MEANT = "013457@$!*", "oieastasiu"
_DEOBFUSCATION_TABLE = bytes.maketrans(_STAND_INS.encode(), _MEANT.encode())
_MAX_INNER_MASK, _MAX_EDGE_MASK = 3, 2

# UTF-8 prefixes for Latin-1 symbols, general and CJK punctuation, and emoji, each mapped to the
# character's length in bytes.
_UTF8_SYMBOL_PREFIXES = {b"\xc2": 2, b"\xe2": 3, b"\xe3\x80": 3, b"\xf0\x9f": 4}

_IS_LETTER_TABLE = bytes(byte > 127 or bytes([byte]).isalpha() for byte in range(256))
_COUNTED_CHARACTERS = string.ascii_uppercase, "!?", string.punctuation
_STEM_LENGTHS = range(4, 9)
_PROXIMITY_WORDS = 5


class TokenizedTexts(NamedTuple):
    """Lowercased, deobfuscated texts with word spans, hashes and a mask of obfuscated bytes."""

    data: np.ndarray
    words: arrays.WordSpans
    hashes: np.ndarray
    masked: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        # Prepend a space so that words from adjacent texts do not merge in the packed buffer.
        padded = pc.binary_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
        data, offsets = arrays.pack_texts(padded)
        data = _blank_unicode_symbols(data)
        is_obfuscated = _find_obfuscated_bytes(data)
        data[is_obfuscated] = arrays.translate(
            data[is_obfuscated], _DEOBFUSCATION_TABLE
        )
        words = arrays.find_words(arrays.PackedTexts(data, offsets), _IS_LETTER_TABLE)
        return cls(
            data,
            words,
            arrays.hash_spans(data, words.starts, words.ends),
            is_obfuscated,
        )

    def masked_words(self) -> np.ndarray:
        return np.unique(
            np.searchsorted(self.words.ends, np.flatnonzero(self.masked), "right")
        )

    def terms(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word positions and hashes for whole words, then for stems of each length.

        A leading or trailing symbol may not be obfuscation (e.g. `@name`), so such words are also
        hashed with it stripped.
        """
        starts, ends, _ = self.words
        positions = np.arange(len(starts))
        yield positions, self.hashes
        edge_obfuscated = np.flatnonzero(self.masked[starts] | self.masked[ends - 1])
        start = starts[edge_obfuscated]
        end = ends[edge_obfuscated]
        for _ in range(_MAX_EDGE_MASK):
            start = start + self.masked[start]
            end = end - self.masked[end - 1]
        yield edge_obfuscated, arrays.hash_spans(self.data, start, end)
        for stem_length in _STEM_LENGTHS:
            positions = positions[ends[positions] - starts[positions] > stem_length]
            stem_starts = starts[positions]
            yield positions, ~arrays.hash_spans(
                self.data, stem_starts, stem_starts + stem_length
            )


class Lexicon(NamedTuple):
    """Graded word and stem hashes, where a higher grade is stronger evidence of toxicity."""

    terms: arrays.HashSet
    grades: np.ndarray
    top_grade: int

    @classmethod
    def of(
        cls, term_grades: dict[int, int], seed_words: Sequence[str], top_grade: int
    ) -> Self:
        term_grades = term_grades | dict.fromkeys(
            hash_words(seed_words).view(np.int64).tolist(), top_grade
        )
        terms = arrays.HashSet.of(np.array(list(term_grades), np.int64).view(np.uint64))
        grades = [term_grades[term] for term in terms.members.view(np.int64).tolist()]
        return cls(terms, np.array(grades, np.int8), top_grade)


class TextCounts(NamedTuple):
    """Word and character counts, with one row per text.

    `words` and `characters` each hold the total count followed by the count for each category.
    `peaks` holds the maximum word count in any window, per window size and abuse category.
    """

    words: np.ndarray
    characters: np.ndarray
    peaks: np.ndarray

    def features(self) -> np.ndarray:
        """Return the whole-text rate of each category, followed by the peak window counts."""
        rates = [
            counts[:, 1:] / np.maximum(counts[:, :1], 1)
            for counts in (self.words, self.characters)
        ]
        return np.hstack([*rates, self.peaks])

    def joined(self, rows: np.ndarray, offsets: np.ndarray) -> Self:
        """Aggregate groups of `rows`, delimited by `offsets`, into counts for longer texts."""
        words, characters = (
            np.add.reduceat(counts[rows], offsets[:-1]) for counts in self[:2]
        )
        return TextCounts(
            words, characters, np.maximum.reduceat(self.peaks[rows], offsets[:-1])
        )


def hash_words(words: Iterable[str]) -> np.ndarray:
    return TokenizedTexts.of(pa.array([" ".join(words)])).hashes


def tally(texts: pa.Array, lexicon: Lexicon) -> TextCounts:
    """Count the words and characters in each text by category.

    The word categories are lexicon matches at or above each grade, matches near a second-person
    pronoun, obfuscated words, and second-person pronouns. The last two are not abusive on their
    own, so they have no peak window counts. The character categories are uppercase letters, `!`
    and `?`, and all punctuation.
    """
    tokenized = TokenizedTexts.of(texts)
    offsets = tokenized.words.bounds
    grades = np.zeros(offsets[-1], np.int8)
    for positions, hashes in tokenized.terms():
        matches, lexicon_indices = lexicon.terms.find(hashes)
        np.maximum.at(grades, positions[matches], lexicon.grades[lexicon_indices])

    pronouns, _ = arrays.HashSet.of(hash_words(_SECOND_PERSON_PRONOUNS)).find(
        tokenized.hashes
    )
    rows = np.searchsorted(offsets, pronouns, "right") - 1
    window_starts = np.maximum(pronouns - _PROXIMITY_WORDS, offsets[rows])
    window_ends = np.minimum(pronouns + _PROXIMITY_WORDS + 1, offsets[rows + 1])
    near_pronoun = np.zeros(len(grades), bool)
    near_pronoun[arrays.concat_ranges(window_starts, window_ends - window_starts)] = (
        True
    )

    abuse_categories = [
        np.flatnonzero(grades > grade) for grade in range(lexicon.top_grade)
    ]
    abuse_categories.append(np.flatnonzero(near_pronoun & (grades > 0)))
    categories = [*abuse_categories, tokenized.masked_words(), pronouns]
    cumulative_counts = [
        offsets,
        *(np.searchsorted(indices, offsets) for indices in categories),
    ]
    peaks = [
        _max_window_counts(indices, offsets, size)
        for size in WINDOW_SIZES
        for indices in abuse_categories
    ]
    return TextCounts(
        np.diff(cumulative_counts).T, _count_characters(texts), np.transpose(peaks)
    )


def count_term_occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct term hashes and their counts, deduplicating words within each text."""
    term_hashes = []
    for chunk in arrays.iter_text_chunks(texts):
        tokenized = TokenizedTexts.of(texts[chunk])
        dedup_keys = tokenized.hashes + arrays.offsets_to_row_indices(
            tokenized.words.bounds
        ).astype(np.uint64)
        is_first = np.zeros(len(dedup_keys), bool)
        is_first[np.unique(dedup_keys, return_index=True)[1]] = True
        term_hashes += [
            hashes[is_first[positions]] for positions, hashes in tokenized.terms()
        ]
    return np.unique(np.concatenate(term_hashes).view(np.int64), return_counts=True)


def _max_window_counts(
    positions: np.ndarray, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Return each text's maximum count of sorted `positions` in any `window_size`-word window."""
    rows = np.searchsorted(offsets, positions, "right") - 1
    ends = np.searchsorted(
        positions, np.minimum(positions + window_size, offsets[rows + 1])
    )
    peaks = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(peaks, rows, ends - np.arange(len(positions)))
    return peaks


def _count_characters(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.pack_texts(texts)
    masks = (
        arrays.translate(data, arrays.make_byte_table(chars))
        for chars in _COUNTED_CHARACTERS
    )
    counts = [arrays.count_by_row(mask.view(bool), offsets) for mask in masks]
    return np.column_stack([np.diff(offsets), *counts])


def _blank_unicode_symbols(data: np.ndarray) -> np.ndarray:
    """Return a copy with non-ASCII quotes, dashes and symbols replaced by spaces.

    These would otherwise be tokenized as letters.
    """
    data, lead_positions = data.copy(), np.flatnonzero(data >= 0xC0)
    for prefix, byte_length in _UTF8_SYMBOL_PREFIXES.items():
        matches = lead_positions
        for offset, byte in enumerate(prefix):
            matches = matches[data[matches + offset] == byte]
        data[matches[:, None] + np.arange(byte_length)] = ord(" ")
    return data


def _find_obfuscated_bytes(data: np.ndarray) -> np.ndarray:
    """Return a mask of short leetspeak runs in words, excluding `!` and `*` at word boundaries."""
    is_letter = np.pad(arrays.translate(data, _IS_LETTER_TABLE).view(bool), 1)
    packed = arrays.PackedTexts(data, np.array([0, len(data)]))
    is_obfuscated = np.zeros(len(data), bool)
    for symbols, max_length, logical_op in (
        (_STAND_INS, _MAX_INNER_MASK, np.logical_and),
        (_STAND_INS.rstrip("!*"), _MAX_EDGE_MASK, np.logical_or),
    ):
        starts, ends, _ = arrays.find_words(packed, arrays.make_byte_table(symbols))
        matches = logical_op(is_letter[starts], is_letter[ends + 1]) & (
            ends - starts <= max_length
        )
        is_obfuscated[
            arrays.concat_ranges(starts[matches], (ends - starts)[matches])
        ] = True
    return is_obfuscated
