"""Verify the candidate pairs in a tile of texts, using matrices instead of one row per pair."""

import numpy as np
import pyarrow as pa

from chequered.llm import arrays
from chequered.llm.minhash import build_ngram_sets, hash_word_ngrams

# Elements that occur in more sets than this are cheaper to count by matrix product than pairwise.
_MAX_SPARSE_FREQUENCY = 12
_MATMUL_CHUNK_COLUMNS = 1024


def verify_tile(tile: pa.Table, words: int, threshold: float) -> pa.Table:
    """Find similar pairs within the host block in turn 0, or between host and guest nodes otherwise.

    A pair is linked if it shares a band and its full n-gram sets meet the Jaccard threshold. Returns
    one row per linked node, with its number of linked documents and its component root in the tile.
    """
    tile = tile.sort_by([("guest", "ascending"), ("node", "ascending")])
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_hosts = len(nodes) - np.count_nonzero(tile["guest"].to_numpy())
    is_self_join = tile["turn"][0].as_py() == 0
    left = slice(0, n_hosts)
    right = slice(0 if is_self_join else n_hosts, len(nodes))

    intersections, sizes = count_intersections(
        *hash_word_ngrams(tile["text"], words), left, right
    )
    adjacency = (
        intersections / (sizes[left, None] + sizes[right] - intersections) >= threshold
    )
    adjacency &= (
        count_intersections(*arrays.flatten_list_array(tile["bands"]), left, right)[0]
        > 0
    )
    if is_self_join:
        adjacency = np.triu(adjacency, 1)

    link_counts = np.zeros(len(nodes), np.int64)
    link_counts[left] += np.einsum("ij,j->i", adjacency, copies[right])
    link_counts[right] += np.einsum("ij,i->j", adjacency, copies[left])
    roots = nodes[_label_components(adjacency, left, right)]
    return pa.table({"node": nodes, "other": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def find_consensus_ngrams(words: int, samples: pa.Array) -> pa.Array:
    """For each list of texts, return the n-grams that occur in more than half of them."""
    consensus_sets = []
    for texts in samples:
        all_ngrams = np.concatenate(build_ngram_sets(texts.values, words))
        ngrams, counts = np.unique(all_ngrams, return_counts=True)
        consensus_sets.append(ngrams[2 * counts > len(texts)])
    return pa.array(consensus_sets, pa.list_(pa.int64()))


def near_consensus(
    words: int, threshold: float, texts: pa.Array, centres: pa.Array
) -> list[bool]:
    """Check if each text is close enough to its consensus that any two such texts meet the threshold.

    Two sets have Jaccard similarity at least t if their symmetric difference is at most
    (1 - t) / (1 + t) of their summed sizes. By the triangle inequality, this holds if each differs
    from a third set by at most that fraction of its own size.
    """
    max_diff_ratio = (1 - threshold) / (1 + threshold) - 1e-12
    return [
        len(np.setxor1d(ngrams, centre.values, assume_unique=True))
        <= max_diff_ratio * len(ngrams)
        for ngrams, centre in zip(build_ngram_sets(texts, words), centres, strict=True)
    ]


def count_intersections(
    elements: np.ndarray, bounds: np.ndarray, rows: slice, columns: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix of pairwise intersection sizes, and the size of every set.

    `rows` must select a prefix of the sets and `columns` a suffix.
    """
    n_sets = len(bounds) - 1
    encoded = np.unique(elements, return_inverse=True)[1]
    entries = np.sort(encoded * n_sets + arrays.offsets_to_row_indices(bounds))
    element_ids, set_ids = np.divmod(entries[np.diff(entries, prepend=-1) > 0], n_sets)
    sizes = np.bincount(set_ids, minlength=n_sets).astype(np.int32)
    intersections = np.zeros((rows.stop, n_sets - columns.start), np.int32)
    is_rare = np.bincount(element_ids)[element_ids] <= _MAX_SPARSE_FREQUENCY

    active, offset = np.flatnonzero(is_rare), 0
    while active.size:
        offset += 1
        active = active[active + offset < len(element_ids)]
        active = active[element_ids[active] == element_ids[active + offset]]
        left = set_ids[active]
        right = set_ids[active + offset] - columns.start
        in_bounds = (left < rows.stop) & (right >= 0)
        np.add.at(intersections, (left[in_bounds], right[in_bounds]), 1)

    set_ids = set_ids[~is_rare]
    column_ids = np.cumsum(np.diff(element_ids[~is_rare], prepend=-1) > 0) - 1
    for start in range(0, column_ids.max(initial=-1) + 1, _MATMUL_CHUNK_COLUMNS):
        chunk = slice(
            *np.searchsorted(column_ids, [start, start + _MATMUL_CHUNK_COLUMNS])
        )
        incidence = np.zeros((n_sets, column_ids[chunk][-1] - start + 1), np.float32)
        incidence[set_ids[chunk], column_ids[chunk] - start] = 1
        intersections += (incidence[rows] @ incidence[columns].T).astype(np.int32)
    return intersections, sizes


def _label_components(adjacency: np.ndarray, rows: slice, columns: slice) -> np.ndarray:
    """Label each text in the tile with the smallest index in its connected component."""
    labels = np.arange(columns.stop, dtype=np.int32)
    sentinel = np.int32(columns.stop)
    while True:
        new_labels = labels.copy()
        for sources, edges, targets in (
            (rows, adjacency, columns),
            (columns, adjacency.T, rows),
        ):
            min_labels = np.where(edges, labels[targets], sentinel).min(
                axis=1, initial=sentinel
            )
            np.minimum.at(new_labels, labels[sources], min_labels)
        while not np.array_equal(new_labels, new_labels[new_labels]):
            new_labels = new_labels[new_labels]
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels
