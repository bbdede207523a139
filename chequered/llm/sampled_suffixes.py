"""Executor-side code for the stored suffix index: suffix sampling, merge scans and array merges.

Only suffixes that start at a minimizer are kept (Grabowski and Raniszewski, 2015). Every window
contains one, and identical windows share it, so no long match is missed. Each array is sorted and
deduplicated by `head`, a fixed-length prefix stored with each suffix. Arrays are stored in pages.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chequered.llm import arrays
from chequered.llm.passages import WindowConfig, find_anchor_positions

# Sentinel `level` for rows from the incoming batch.
NEW = -1

PAGES_SCHEMA = "shard int, page int, entries binary"
BUNDLES_SCHEMA = f"level int, {PAGES_SCHEMA}, keys array<long>, anchors array<long>"
SCAN_RESULT_SCHEMA = (
    f"part string, {PAGES_SCHEMA}, keys array<long>, anchors array<long>"
)

_ENTRIES_PER_PAGE = 4096
_HASH_LIST_TYPE = pa.list_(pa.int64())
_PAGE_ARROW_FIELDS = {"shard": pa.int32(), "page": pa.int32(), "entries": pa.binary()}
_BUNDLES_ARROW_SCHEMA = pa.schema(
    {
        "level": pa.int32(),
        **_PAGE_ARROW_FIELDS,
        "keys": _HASH_LIST_TYPE,
        "anchors": _HASH_LIST_TYPE,
    }
)
_SCAN_RESULT_ARROW_SCHEMA = _BUNDLES_ARROW_SCHEMA.set(0, pa.field("part", pa.string()))


def entry_dtype(windows: WindowConfig) -> np.dtype:
    """Return the suffix entry dtype: prefix, document key, position and passage-extracted flag."""
    return np.dtype(
        [("head", f"S{windows.gram}"), ("key", "i8"), ("position", "i4"), ("cut", "?")]
    )


def sample_suffixes(
    windows: WindowConfig, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample suffixes of new texts into `BUNDLES_SCHEMA` rows, grouped by Arrow batch and shard.

    When a prefix repeats within a batch, only one suffix is sent to that prefix's shard. The rest
    are known matches and are partitioned by document key, so common passages do not cause skew.
    """
    for batch in batches:
        chunks = (batch[rows] for rows in arrays.iter_text_chunks(batch["text"]))
        entries = np.concatenate([_entries(windows, chunk) for chunk in chunks])
        anchors = _anchor_hashes(entries)
        order = np.argsort(anchors)
        entries = entries.take(order)
        anchors = anchors[order]
        is_duplicate = _mark_duplicates(entries)
        is_match = is_duplicate & (entries["key"] != np.roll(entries["key"], 1))

        by_prefix = _partition_by_shard(
            anchors[~is_duplicate] % shards, entries[~is_duplicate]
        )
        matches = np.column_stack([entries["key"], anchors])[is_match]
        by_key = _partition_by_shard(matches[:, 0] % shards, matches)
        rows = [
            {"shard": shard, "entries": group.tobytes()} for shard, group in by_prefix
        ]
        rows += [
            {"shard": shard, "keys": group[:, 0], "anchors": group[:, 1]}
            for shard, group in by_key
        ]
        yield pa.RecordBatch.from_pylist(
            [{"level": NEW, **row} for row in rows], _BUNDLES_ARROW_SCHEMA
        )


def split_pages(
    windows: WindowConfig, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Repartition `PAGES_SCHEMA` rows to a multiple of their shard count, preserving sort order."""
    for batch in batches:
        for page, serialised in zip(
            batch["page"].to_pylist(), batch["entries"], strict=True
        ):
            entries = np.frombuffer(serialised.as_buffer(), entry_dtype(windows))
            partitions = _partition_by_shard(_anchor_hashes(entries) % shards, entries)
            rows = [
                {"shard": shard, "page": page, "entries": group.tobytes()}
                for shard, group in partitions
            ]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(_PAGE_ARROW_FIELDS))


def scan_shard(
    windows: WindowConfig, first_merged_level: int, shard: pa.Table
) -> pa.Table:
    """Sort a shard's new suffixes and merge-scan them against its array at every level.

    Output rows are tagged by `part`. `pages` holds the new level, merged with all levels from
    `first_merged_level` onwards; `new` holds incoming documents and their duplicated anchors; `old`
    holds indexed documents and their matched anchors whose passages are not yet extracted.
    """
    shard = shard.sort_by([("level", "descending"), ("page", "ascending")])

    def read_level(level: int) -> np.ndarray:
        pages = shard["entries"].filter(pc.equal(shard["level"], level))
        return arrays.pack_texts(pages).data.view(entry_dtype(windows))

    new = read_level(NEW)
    new = new.take(np.argsort(new["head"], kind="stable"))
    should_insert = ~_mark_duplicates(new)
    pending_extraction = [new[:0]]
    arrays_to_merge = []
    for level in (
        level for level in pc.unique(shard["level"]).to_pylist() if level != NEW
    ):
        old = read_level(level)
        positions = np.searchsorted(old["head"][:-1], new["head"])
        is_match = old["head"][positions] == new["head"]
        matched_entries = old[np.unique(positions[is_match])]
        pending_extraction.append(matched_entries[~matched_entries["cut"]])
        new["cut"] |= is_match
        should_insert &= ~is_match
        arrays_to_merge += [old] * (level >= first_merged_level)

    merged = new[should_insert]
    for old in arrays_to_merge:
        merged = np.insert(old, np.searchsorted(old["head"], merged["head"]), merged)
    pages = (
        merged[start : start + _ENTRIES_PER_PAGE]
        for start in range(0, len(merged), _ENTRIES_PER_PAGE)
    )
    rows = [
        {
            "part": "pages",
            "shard": shard["shard"][0].as_py(),
            "page": page_index,
            "entries": page.tobytes(),
        }
        for page_index, page in enumerate(pages)
    ]
    for part, entries in (
        ("new", new[new["cut"]]),
        ("old", np.concatenate(pending_extraction)),
    ):
        rows.append(
            {
                "part": part,
                "keys": entries["key"].copy(),
                "anchors": _anchor_hashes(entries),
            }
        )
    known_matches = {
        name: pc.list_flatten(shard[name]).to_numpy() for name in ("keys", "anchors")
    }
    return pa.Table.from_pylist(
        [*rows, {"part": "new", **known_matches}], _SCAN_RESULT_ARROW_SCHEMA
    )


def _entries(windows: WindowConfig, batch: pa.RecordBatch) -> np.ndarray:
    data, offsets = arrays.pack_texts(batch["text"])
    row_indices, positions = find_anchor_positions(windows, batch["text"])
    entries = np.zeros(len(row_indices), entry_dtype(windows))
    prefixes = np.ndarray(
        max(len(data) - windows.gram + 1, 0), f"S{windows.gram}", data, strides=(1,)
    )
    entries["head"] = prefixes[offsets[row_indices] + positions]
    entries["key"], entries["position"] = (
        batch["key"].to_numpy()[row_indices],
        positions,
    )
    return entries


def _anchor_hashes(entries: np.ndarray) -> np.ndarray:
    """Hash each prefix as `passages` does. Before mixing, the hash is linear in the bytes."""
    prefix_length = entries.dtype["head"].itemsize
    (coefficients,) = arrays.hash_ngrams(
        np.eye(prefix_length, dtype=np.uint8), prefix_length
    )
    prefixes = entries["head"].copy().view(np.uint8).reshape(-1, prefix_length)
    return arrays.mix64(np.einsum("ij,j->i", prefixes, coefficients)).view(np.int64)


def _mark_duplicates(entries: np.ndarray) -> np.ndarray:
    """Set `cut` in place on runs of equal prefixes; return a mask of all but the first of each."""
    is_duplicate = np.zeros(len(entries), bool)
    is_duplicate[1:] = entries["head"][1:] == entries["head"][:-1]
    entries["cut"] |= is_duplicate | np.roll(is_duplicate, -1)
    return is_duplicate


def _partition_by_shard(
    shards: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    shard_ids, starts = np.unique(shards[order], return_index=True)
    return zip(
        shard_ids.tolist(), np.split(rows.take(order, axis=0), starts)[1:], strict=True
    )
