"""Document-level text statistics that are independent of language and line wrapping.

Counts are log-transformed and ratios are arcsine-square-root-transformed, which brings them closer
to the normal distributions that quadratic discriminant analysis assumes.
"""

import string

import numpy as np
import pyarrow as pa

from chequered.llm import arrays

STATISTIC_NAMES = [
    *["words", "word_length", "word_length_spread", "sentence_length"],
    *["capitals", "digits", "punctuation", "symbols", "short_words", "stutters"],
    *["repeated_words", "repeated_trigrams", "repeated_lines"],
]

_PUNCTUATION = ".,;:!?'\"()-"
_SENTENCE_ENDS = ".!?"
_SYMBOLS = "".join(char for char in string.punctuation if char not in _PUNCTUATION)
_COUNTED_BYTE_CLASSES = [
    arrays.make_byte_table(chars)
    for chars in (string.ascii_uppercase, string.digits, _PUNCTUATION, _SYMBOLS)
]
_NON_NEWLINE_TABLE = bytes(byte not in b"\r\n" for byte in range(256))


def compute_text_statistics(column: pa.Array) -> np.ndarray:
    """Return a row of `STATISTIC_NAMES` per text. Lengths are in bytes; empty text gives zeros."""
    data, bounds = texts = arrays.pack_texts(column)
    words = arrays.find_words(texts)
    lines = arrays.find_words(texts, _NON_NEWLINE_TABLE)
    n_words = np.diff(words.bounds)
    n_lines = np.diff(lines.bounds)
    word_lengths = words.ends - words.starts
    row_ids = arrays.offsets_to_row_indices(words.bounds)
    hashes = arrays.hash_spans(data, words.starts, words.ends)

    n_word_bytes = np.bincount(row_ids, word_lengths, len(column))
    mean = _safe_ratio(n_word_bytes, n_words)
    variance = (
        _safe_ratio(np.bincount(row_ids, word_lengths**2, len(column)), n_words)
        - mean**2
    )
    ends_sentence = arrays.translate(
        data[words.ends - 1], arrays.make_byte_table(_SENTENCE_ENDS)
    )
    sentence_length = _safe_ratio(
        n_words, arrays.count_by_row(ends_sentence, words.bounds)
    )
    counts = [n_words, mean, np.sqrt(np.maximum(variance, 0)), sentence_length]

    is_adjacent_duplicate = (hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
    in_same_row = row_ids[2:] == row_ids[:-2]
    trigrams = arrays.hash_ngrams(hashes, 3)[in_same_row]
    line_hashes = arrays.hash_spans(data, lines.starts, lines.ends)
    class_masks = (
        arrays.translate(data, table).view(bool) for table in _COUNTED_BYTE_CLASSES
    )
    ratios = [
        *(
            _safe_ratio(arrays.count_by_row(mask, bounds), n_word_bytes)
            for mask in class_masks
        ),
        _safe_ratio(arrays.count_by_row(word_lengths <= 3, words.bounds), n_words),
        _safe_ratio(arrays.count_by_row(is_adjacent_duplicate, words.bounds), n_words),
        _safe_ratio(_count_duplicate_hashes(hashes, row_ids, len(column)), n_words),
        _safe_ratio(
            _count_duplicate_hashes(trigrams, row_ids[2:][in_same_row], len(column)),
            n_words,
        ),
        _safe_ratio(
            _count_duplicate_hashes(
                line_hashes, arrays.offsets_to_row_indices(lines.bounds), len(column)
            ),
            n_lines,
        ),
    ]
    return np.column_stack([*np.log1p(counts), *np.arcsin(np.sqrt(ratios))])


def _safe_ratio(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return counts / np.maximum(totals, 1)


def _count_duplicate_hashes(
    hashes: np.ndarray, row_ids: np.ndarray, n_rows: int
) -> np.ndarray:
    """Count the duplicate hashes within each row, excluding first occurrences."""
    keys = np.sort((row_ids.astype(np.uint64) << 40) | (hashes >> 24))
    duplicate_keys = keys[1:][keys[1:] == keys[:-1]]
    return np.bincount((duplicate_keys >> 40).astype(np.int64), minlength=n_rows)
