"""Partition a corpus into index shards so that identical text windows land in the same shard.

Searching every shard for every document would be quadratic in corpus size. Instead, each window is
partitioned by its *anchor*: the minimum hash of the shorter n-grams in it (a minimizer; Roberts
et al., 2004). Adjacent windows usually share an anchor and are shuffled together as one *passage*.

1. Count anchors. If an anchor occurs only once in the corpus, its windows cannot be duplicates.
2. Extract and deduplicate the remaining passages. Only the earliest copy needs to be searched.
3. Build shards of bounded size. Skewed anchors that exceed a shard are partitioned per window.
4. Use the caller's index to find which windows in each shard are first occurrences.

Hashes are only used for partitioning. Duplicates are detected by comparing the text itself.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from chequered.llm import arrays
from chequered.llm.frames import (
    SPANS_TYPE,
    add_struct_fields,
    join_lookup,
    merge_spans,
    make_text_udf,
)
from chequered.session import shuffle_partitions
from chequered.sources.scratch import Stage, stage, workspace

_DOCUMENT_KEY = ["place", "key"]
_FIRST, _LAST_PLACE = -(2**63), 2**63 - 1
_GROUPS_PER_TASK = 16
_ANCHORS_PER_BUCKET = 500_000
_TYPICAL_WORD_BYTES = 6
_NEGLIGIBLE_BYTES = 1 << 16
_PASSAGES_SCHEMA = "edges array<int>, passages array<struct<anchor: long, passage: binary, starts: array<int>>>"

# Takes a shard's passages in corpus order and each passage's document rank. Returns a flat mask
# over all their windows, true where the window occurred earlier.
ShardSearch = Callable[[pa.Array, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class WindowConfig:
    """Deduplication window of `size` words or bytes, optionally also matched within a document."""

    size: int
    of_words: bool
    within_document: bool

    def __post_init__(self):
        if self.size < 1:
            raise ValueError("a window must hold at least one word or byte")

    @property
    def gram(self) -> int:
        return math.ceil(self.size / (3 if self.of_words else 4))

    @property
    def bytes_per_anchor(self) -> float:
        return (
            (self.size - self.gram + 2)
            / 2
            * (_TYPICAL_WORD_BYTES if self.of_words else 1)
        )

    def units(self, text: bytes) -> bytes | list[bytes]:
        return text.split() if self.of_words else text

    def passage(self, tokens: bytes | list[bytes], start: int, count: int) -> bytes:
        """Return the text of `count` consecutive windows, joining words with a single space."""
        passage_tokens = tokens[start : start + count + self.size - 1]
        return b" ".join(passage_tokens) if self.of_words else passage_tokens

    def counts(self, passages: pa.Array) -> np.ndarray:
        """Return the number of windows in each passage."""
        texts = arrays.pack_texts(passages)
        tokens = arrays.find_words(texts) if self.of_words else texts
        return np.diff(tokens.bounds) - self.size + 1


def add_repeated_spans(
    docs: DataFrame, windows: WindowConfig, search: ShardSearch, shard_bytes: int
) -> DataFrame:
    """Add `removed_spans`, the maximal word or byte spans covered by duplicate windows."""
    texts = select_document_texts(docs)
    with workspace(docs.sparkSession) as materialize:
        doc_passages = materialize(
            extract_shared_passages(
                texts, materialize(_find_shared_anchors(texts, windows)), windows
            )
        )
        distinct = materialize(deduplicate_passages(doc_passages))
        spans = stage(
            repeated_spans(
                doc_passages, distinct, windows, search, shard_bytes, materialize
            )
        )
    return join_removed_spans(docs, spans)


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select each document's `place`, `key` and `text`, with the text cast to binary."""
    key_columns = [
        column.alias(name) for name, column in _document_key_columns().items()
    ]
    return docs.select(*key_columns, F.col("text").cast("binary"))


def group_anchors_by_document(anchors: DataFrame) -> DataFrame:
    """Aggregate (`key`, `anchor`) rows into a set of `anchors` per document."""
    return anchors.groupBy("key").agg(F.collect_set("anchor").alias("anchors"))


def extract_shared_passages(
    texts: DataFrame, shared: DataFrame, windows: WindowConfig
) -> DataFrame:
    """Extract each document's `passages` with `shared` anchors and their boundaries (`edges`)."""
    extract_udf = make_text_udf(partial(_extract_passages, windows), _PASSAGES_SCHEMA)
    doc_passages = add_struct_fields(
        texts.join(shared, "key"), extract_udf("text", "anchors")
    )
    return doc_passages.select(*_DOCUMENT_KEY, "edges", "passages")


def deduplicate_passages(doc_passages: DataFrame) -> DataFrame:
    return _keep_first_occurrences(
        doc_passages.select(*_DOCUMENT_KEY, F.inline("passages"))
    )


def mark_passages_as_earliest(passages: DataFrame) -> DataFrame:
    """Format (`anchor`, `passage`) rows like `deduplicate_passages`, preceding all documents."""
    sentinel_key = dict.fromkeys(_DOCUMENT_KEY, F.lit(_FIRST))
    return passages.withColumns({**sentinel_key, "starts": F.array(F.lit(0))})


def repeated_spans(
    doc_passages: DataFrame,
    distinct: DataFrame,
    windows: WindowConfig,
    search: ShardSearch,
    shard_bytes: int,
    keep: Stage,
) -> DataFrame:
    """Search the `distinct` passages and return `removed_spans` per document in `doc_passages`."""
    first_occurrences = keep(
        _group_by_shard(distinct, windows, shard_bytes, keep).applyInArrow(
            lambda shard: _find_first_occurrences(windows, search, shard),
            "place long, key long, edges array<int>",
        )
    )
    edges = (
        doc_passages.select(*_DOCUMENT_KEY, "edges")
        .dropDuplicates(_DOCUMENT_KEY)
        .union(first_occurrences)
    )
    edges = edges.groupBy(*_DOCUMENT_KEY).agg(
        F.flatten(F.collect_list("edges")).alias("edges")
    )
    return edges.select(
        *_DOCUMENT_KEY,
        _make_repeated_spans_udf(windows)("edges").alias("removed_spans"),
    )


def join_removed_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each document's `removed_spans` from the result of `repeated_spans`."""
    joined = join_lookup(docs, spans, **_document_key_columns())
    return joined.withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array().cast(SPANS_TYPE))
    )


def find_anchor_positions(
    windows: WindowConfig, column: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's row index and the start position of its anchor n-gram in that row."""
    ngrams, offsets = _hash_text_ngrams(windows, column)
    rows, starts, *_ = _find_anchor_runs(windows, ngrams, offsets)
    if not rows.size:
        return rows, starts
    window_ngrams = sliding_window_view(ngrams, windows.size - windows.gram + 1)
    # Process in chunks, since every window is a passage in a text of one repeated character.
    start_chunks = np.array_split(offsets[rows] + starts, math.ceil(len(rows) / 4096))
    return rows, starts + np.concatenate(
        [window_ngrams[chunk].argmin(axis=1) for chunk in start_chunks]
    )


def _document_key_columns() -> dict[str, Column]:
    """Return a document's sort position and a hash that disambiguates duplicate doc_ids."""
    position = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_PLACE))
    return {"place": position, "key": F.xxhash64("doc_id", "text")}


def _hash_text_ngrams(
    windows: WindowConfig, column: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash at each word or byte position, and the per-text offsets."""
    values, offsets = texts = arrays.pack_texts(column)
    if windows.of_words:
        starts, ends, offsets = arrays.find_words(texts)
        values = arrays.hash_spans(texts.data, starts, ends)
    return arrays.hash_ngrams(values, windows.gram), offsets


def _find_anchor_runs(
    windows: WindowConfig, grams: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row index, first window, window count and anchor of each passage."""
    minimizers = arrays.sliding_minimum(grams, windows.size - windows.gram + 1)

    # Also end a passage when its anchor leaves the window, so identical windows never share one.
    is_boundary = np.ones(len(minimizers) + 1, bool)
    is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
    is_boundary[1:] |= minimizers == grams[: len(minimizers)]
    has_window = np.diff(offsets) >= windows.size
    is_boundary[offsets[:-1][has_window]] = is_boundary[
        offsets[1:][has_window] - windows.size + 1
    ] = True

    edges = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, edges[:-1], "right") - 1
    in_bounds = edges[:-1] + windows.size <= offsets[rows + 1]
    rows = rows[in_bounds]
    starts = edges[:-1][in_bounds]
    anchors = arrays.mix64(minimizers[starts]).view(np.int64)
    return rows, starts - offsets[rows], np.diff(edges)[in_bounds], anchors


def _find_shared_anchors(texts: DataFrame, windows: WindowConfig) -> DataFrame:
    """Return the `anchors` of each document `key` that occur more than once in the corpus."""
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = _balanced_group_count(
        texts, total_bytes / windows.bytes_per_anchor / _ANCHORS_PER_BUCKET
    )
    bucketed_anchors = texts.select("key", "text").mapInArrow(
        partial(_bucket_anchors, windows, buckets),
        "bucket long, anchors array<long>, keys array<long>, settled array<boolean>",
    )
    by_bucket = _group_round_robin(bucketed_anchors, "bucket", buckets)
    return group_anchors_by_document(
        by_bucket.applyInArrow(_find_repeated_anchors, "key long, anchor long")
    )


def _balanced_group_count(rows: DataFrame, min_groups: float) -> int:
    """Round `min_groups` up to a positive multiple of the shuffle partition count."""
    n_partitions = shuffle_partitions(rows.sparkSession)
    return n_partitions * max(math.ceil(min_groups / n_partitions), 1)


def _group_round_robin(rows: DataFrame, column: str, n_groups: int) -> GroupedData:
    """Assign groups to partitions round-robin, since hashing so few keys would cause skew."""
    n_partitions = max(
        shuffle_partitions(rows.sparkSession), math.ceil(n_groups / _GROUPS_PER_TASK)
    )
    with_group = rows.withColumn("group", F.pmod(column, F.lit(n_groups)).cast("int"))
    return with_group.repartitionById(n_partitions, "group").groupBy("group")


def _bucket_anchors(
    windows: WindowConfig, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per batch and bucket, which is several times cheaper than one row per anchor.

    An anchor duplicated within the batch is flagged `settled`. Only one occurrence is bucketed by
    anchor; the rest are bucketed by document key, so a frequent anchor does not cause skew.
    """
    for batch in batches:
        anchors, keys = [], []
        for chunk in arrays.iter_text_chunks(batch["text"]):
            rows, _, _, chunk_anchors = _find_anchor_runs(
                windows, *_hash_text_ngrams(windows, batch["text"][chunk])
            )
            anchors.append(chunk_anchors)
            keys.append(batch["key"][chunk].to_numpy()[rows])
        anchors, keys = np.concatenate(anchors), np.concatenate(keys)
        order = np.argsort(anchors)
        anchors, keys = anchors[order], keys[order]

        is_duplicate = np.zeros(len(anchors), bool)
        is_duplicate[1:] = anchors[1:] == anchors[:-1]
        repeated_in_batch = is_duplicate | np.roll(is_duplicate, -1)
        bucket_ids = np.where(is_duplicate, keys, anchors) % buckets
        emit_indices = np.flatnonzero(~is_duplicate | (keys != np.roll(keys, 1)))
        emit_indices = emit_indices[
            np.argsort(
                bucket_ids[emit_indices].astype(np.min_scalar_type(buckets)),
                kind="stable",
            )
        ]
        used_buckets, sizes = np.unique(bucket_ids[emit_indices], return_counts=True)
        offsets = arrays.sizes_to_offsets(sizes).astype(np.int32)
        list_columns = [
            pa.ListArray.from_arrays(offsets, values[emit_indices])
            for values in (anchors, keys, repeated_in_batch)
        ]
        yield pa.record_batch(
            [used_buckets, *list_columns], ["bucket", "anchors", "keys", "settled"]
        )


def _find_repeated_anchors(bucket: pa.Table) -> pa.Table:
    anchors, keys, repeated_in_batch = (
        arrays.flatten_list_array(bucket[name])[0]
        for name in ("anchors", "keys", "settled")
    )
    _, inverse, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    is_repeated = repeated_in_batch | (counts[inverse] > 1)
    return pa.table({"key": keys[is_repeated], "anchor": anchors[is_repeated]})


def _extract_passages(
    windows: WindowConfig, texts: pa.Array, shared: pa.Array
) -> list[tuple]:
    """Return the boundaries and passages of each text's window runs that have shared anchors."""
    rows, *runs = _find_anchor_runs(windows, *_hash_text_ngrams(windows, texts))
    is_shared = np.isin(runs[-1], arrays.flatten_list_array(shared)[0])
    offsets = np.searchsorted(rows[is_shared], np.arange(len(texts) + 1))
    runs = np.column_stack(runs)[is_shared].tolist()

    results = []
    for row, text in enumerate(texts.to_pylist()):
        text_runs, tokens = runs[offsets[row] : offsets[row + 1]], windows.units(
            text or b""
        )
        starts_by_passage = defaultdict(list)
        for start, count, anchor in text_runs:
            starts_by_passage[anchor, windows.passage(tokens, start, count)].append(
                start
            )
        spans = merge_spans((start, start + count) for start, count, _ in text_runs)
        edges = [edge for span in spans for edge in span]
        results.append(
            (
                edges,
                [(*passage, starts) for passage, starts in starts_by_passage.items()],
            )
        )
    return results


def _keep_first_occurrences(passages: DataFrame) -> DataFrame:
    """Deduplicate passages, keeping the earliest document and the start positions within it."""
    first = F.min(F.struct(*_DOCUMENT_KEY, "starts")).alias("first")
    return (
        passages.groupBy("anchor", "passage")
        .agg(first)
        .select("anchor", "passage", "first.*")
    )


def _group_by_shard(
    passages: DataFrame, windows: WindowConfig, shard_bytes: int, keep: Stage
) -> GroupedData:
    """Group passages by shard, splitting skewed anchors that exceed a shard or a task's share."""
    sum_bytes = F.sum(F.length("passage"))
    total_bytes = passages.agg(sum_bytes).first()[0] or 0
    bytes_per_task = max(
        total_bytes / shuffle_partitions(passages.sparkSession), _NEGLIGIBLE_BYTES
    )
    anchor_sizes = passages.groupBy("anchor").agg(sum_bytes.alias("size"))
    skewed_anchors = keep(
        anchor_sizes.filter(F.col("size") > min(shard_bytes, bytes_per_task)).select(
            "anchor"
        )
    )
    if not skewed_anchors.isEmpty():
        exploded = keep(
            _explode_to_windows(
                passages.join(skewed_anchors, "anchor", "left_semi"), windows
            )
        )
        passages = passages.join(skewed_anchors, "anchor", "left_anti").unionByName(
            exploded
        )
        total_bytes += exploded.agg(sum_bytes).first()[0]
    return _group_round_robin(
        passages, "anchor", _balanced_group_count(passages, total_bytes / shard_bytes)
    )


def _explode_to_windows(passages: DataFrame, windows: WindowConfig) -> DataFrame:
    """Explode passages into single-window passages, each anchored by the hash of its full text."""

    def split_into_windows(column: pa.Array) -> list[list[bytes]]:
        return [
            [
                windows.passage(tokens, start, 1)
                for start in range(len(tokens) - windows.size + 1)
            ]
            for tokens in map(windows.units, column.to_pylist())
        ]

    exploded = (
        passages.withColumn(
            "singles", make_text_udf(split_into_windows, "array<binary>")("passage")
        )
        .select(
            *_DOCUMENT_KEY, "starts", F.posexplode("singles").alias("offset", "passage")
        )
        .withColumn(
            "starts", F.transform("starts", lambda start: start + F.col("offset"))
        )
        .groupBy(*_DOCUMENT_KEY, "passage")
        .agg(F.sort_array(F.flatten(F.collect_set("starts"))).alias("starts"))
    )
    return _keep_first_occurrences(exploded.withColumn("anchor", F.xxhash64("passage")))


def _find_first_occurrences(
    windows: WindowConfig, search: ShardSearch, shard: pa.Table
) -> pa.Table:
    """Return the document-relative boundaries of window runs that have no earlier occurrence."""
    starts, offsets = arrays.flatten_list_array(shard["starts"])
    doc_positions = shard["place"].to_numpy()
    keys = shard["key"].to_numpy()
    order = np.lexsort([starts[offsets[:-1]], keys, doc_positions])
    passages = shard["passage"].combine_chunks().take(order)
    is_new_document = (np.diff(doc_positions[order]) != 0) | (np.diff(keys[order]) != 0)
    is_repeated = search(passages, arrays.sizes_to_offsets(is_new_document))

    window_counts = windows.counts(passages)
    is_first = ~is_repeated & np.repeat(keys[order] != _FIRST, window_counts)
    rows, *run_bounds = arrays.find_true_runs(
        is_first, arrays.sizes_to_offsets(window_counts)
    )
    rows = order[rows]
    n_occurrences = (
        np.ones_like(rows) if windows.within_document else np.diff(offsets)[rows]
    )
    passage_starts = starts[arrays.concat_ranges(offsets[rows], n_occurrences)]
    edges = (
        np.repeat(np.column_stack(run_bounds), n_occurrences, axis=0)
        + passage_starts[:, None]
    ).astype(np.int32)
    rows = np.repeat(rows, n_occurrences)
    return pa.table(
        {
            "place": doc_positions[rows],
            "key": keys[rows],
            "edges": arrays.matrix_to_list_array(edges),
        }
    )


def _make_repeated_spans_udf(windows: WindowConfig) -> Callable[..., Column]:
    """Build a UDF returning the spans covered by searched windows that are not first occurrences.

    First-occurrence runs are nested in the searched runs, so each boundary toggles between
    duplicate and non-duplicate windows.
    """

    def edges_to_spans(edges: list[int]) -> list[tuple[int, int]]:
        runs = zip(edges[::2], edges[1::2], strict=True)
        return merge_spans(
            (start, end + windows.size - 1) for start, end in runs if start < end
        )

    def compute_document_spans(column: pa.Array) -> pa.Array:
        arrow_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        return pa.array(
            [edges_to_spans(np.sort(edges.values).tolist()) for edges in column],
            arrow_type,
        )

    return F.arrow_udf(compute_document_spans, SPANS_TYPE)
