"""Word n-gram sets and their banded MinHash signatures (Broder, 1997)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chequered.llm import arrays


@dataclass(frozen=True)
class Banding:
    """LSH with `bands` bands of `rows` MinHashes. Two sets are candidates if any band matches."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding within `max_hashes` with `recall` at `similarity`."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach recall {recall} at {similarity}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def hashes(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of band hashes per set. Every set must be non-empty."""
        seeds = arrays.mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32) | 1
        values = (ngrams >> 32).astype(np.uint32) | 1
        permuted = np.empty_like(values)
        min_hashes = np.empty((len(seeds), len(offsets) - 1), np.uint64)
        for row, multiplier in enumerate(multipliers):
            np.multiply(values, multiplier, out=permuted)
            min_hashes[row] = np.minimum.reduceat(permuted, offsets[:-1])
        salted = arrays.mix64(min_hashes + seeds[:, None]).reshape(
            self.bands, self.rows, len(offsets) - 1
        )
        return salted.sum(axis=1).T.view(np.int64)


def hash_word_ngrams(
    column: pa.Array | pa.ChunkedArray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of lowercased word n-grams, including duplicates, and per-text offsets.

    A text with at least one word but fewer than `ngram_size` is padded to a single n-gram.
    """
    texts = arrays.pack_texts(pc.utf8_lower(column))
    starts, ends, offsets = arrays.find_words(texts)
    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, np.maximum(ngram_size - word_counts, 0), 0)
    word_hashes = arrays.hash_spans(texts.data, starts, ends)
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
    ngram_counts = np.maximum(word_counts + padding - ngram_size + 1, 0)
    positions = arrays.concat_ranges(
        arrays.sizes_to_offsets(word_counts + padding)[:-1], ngram_counts
    )
    return arrays.mix64(
        arrays.hash_ngrams(word_hashes, ngram_size)[positions]
    ), arrays.sizes_to_offsets(ngram_counts)


def build_ngram_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the distinct `hash_word_ngrams` hashes of each text."""
    ngrams, offsets = hash_word_ngrams(texts, ngram_size)
    return [
        np.unique(text_ngrams)
        for text_ngrams in np.split(ngrams.view(np.int64), offsets[1:-1])
    ][: len(texts)]
