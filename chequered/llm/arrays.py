"""Vectorized operations on text batches stored as flat NumPy arrays, avoiding Python loops.

Throughout, row offsets (`offsets`, or the `bounds` field) have one more entry than there are rows:
row `i` covers the elements from `offsets[i]` up to, but excluding, `offsets[i + 1]`.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup table for `bytes.translate`: 0 for ASCII whitespace, 1 for every other byte.
NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_CHUNK_BYTES = 1 << 19


class PackedTexts(NamedTuple):
    """The concatenated UTF-8 bytes of a batch of texts, with their row offsets."""

    data: np.ndarray
    bounds: np.ndarray


class WordSpans(NamedTuple):
    """Word start and end positions in `PackedTexts.data`, with offsets grouping them by text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def iter_text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield one or more row slices, sized so that their intermediate arrays stay in cache."""
    return iter_slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), _CHUNK_BYTES
    )


def iter_slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield one or more row slices, each with a total size of about `target_size`."""
    split_points = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // target_size)) + 1
    )
    return (
        slice(*row_range)
        for row_range in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def pack_texts(texts: pa.Array | pa.ChunkedArray) -> PackedTexts:
    """Pack Arrow strings or binaries into one byte array, treating nulls as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return PackedTexts(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpack_texts(texts: PackedTexts) -> pa.Array:
    """Convert the output of `pack_texts` back to an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(texts.bounds.astype(np.int64)),
        pa.py_buffer(texts.data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(texts.bounds) - 1, buffers)


def make_byte_table(chars: str) -> bytes:
    """Build a `translate` table mapping the given ASCII characters to 1 and other bytes to 0."""
    table = bytearray(256)
    for byte in chars.encode():
        table[byte] = 1
    return bytes(table)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def find_words(
    texts: PackedTexts, word_table: bytes = NON_WHITESPACE_TABLE
) -> WordSpans:
    """Find maximal runs of bytes that `word_table` maps to 1, never crossing a text boundary."""
    in_word = np.pad(translate(texts.data, word_table).view(bool), 1)
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[texts.bounds] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return WordSpans(starts, ends, np.searchsorted(starts, texts.bounds))


def extract_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract the bytes of each span. Spans must be sorted and must not overlap."""
    with_gaps = unpack_texts(
        PackedTexts(data, np.append(np.column_stack([starts, ends]).ravel(), len(data)))
    )
    return with_gaps.take(np.arange(0, len(with_gaps), 2))


def dictionary_encode_words(
    data: np.ndarray, words: WordSpans
) -> tuple[np.ndarray, pa.Array]:
    """Return word ids and their dictionary. Words share an id exactly when their bytes match."""
    encoded = extract_spans(data, words.starts, words.ends).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def count_by_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of `mask` in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def find_true_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the row index and the row-relative start and end of each run of true values."""
    runs = find_words(PackedTexts(mask.view(np.uint8), offsets), bytes(range(256)))
    rows = offsets_to_row_indices(runs.bounds)
    return rows, runs.starts - offsets[rows], runs.ends - offsets[rows]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_A
    values = (values ^ (values >> 27)) * _MIX_B
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, read in 8-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    sizes = ends - starts
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)
    long_spans = np.flatnonzero(sizes > 8)
    if long_spans.size:
        block_counts = (sizes[long_spans] - 1) // 8
        span = np.repeat(long_spans, block_counts)
        offset = 8 * concat_ranges(1, block_counts)
        tail = (
            blocks[starts[span] + offset]
            & _LOW_BYTE_MASKS[np.minimum(sizes[span] - offset, 8)]
        )
        tail = mix64(mix64(tail) + offset.astype(np.uint64) * _GOLDEN)
        hashes[long_spans] += np.add.reduceat(tail, sizes_to_offsets(block_counts)[:-1])
    return mix64(hashes)


def hash_ngrams(values: np.ndarray, size: int) -> np.ndarray:
    """Compute a polynomial hash of each n-gram of length `size`, in O(log size) array steps."""
    if size == 1:
        return np.multiply(values, _MIX_A, dtype=np.uint64)
    half = size // 2
    half_hashes = hash_ngrams(values, half)
    hashes = half_hashes[:-half] * pow(_GOLDEN, half, 1 << 64)
    hashes += half_hashes[half:]
    if size % 2:
        hashes = hashes[:-1] + values[size - 1 :]
        hashes *= _GOLDEN
    return hashes


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


class HashSet(NamedTuple):
    """Sorted, well-mixed hashes with a bitmap prefilter that skips the search for most misses."""

    members: np.ndarray
    bitmap: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> "HashSet":
        members = np.unique(hashes)
        bitmap = np.zeros(16 << len(members).bit_length(), bool)
        bitmap[members.view(np.int64) & (len(bitmap) - 1)] = True
        return cls(members, bitmap)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index in `hashes` and the index in `members` of each match."""
        candidates = np.flatnonzero(
            self.bitmap[hashes.view(np.int64) & (len(self.bitmap) - 1)]
        )
        member_indices = np.searchsorted(self.members[:-1], hashes[candidates])
        is_member = self.members[member_indices] == hashes[candidates]
        return candidates[is_member], member_indices[is_member]


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of an Arrow list array."""
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )
