"""Exact prefix and positional filtering of pairs in oversized buckets (Xiao et al., 2008).

Texts that share boilerplate collide in many LSH bands without being similar. With n-grams in a
global order, rarest first, two texts can only overlap from their first common n-gram onward, so
enough n-grams must remain there to meet the threshold. Boilerplate sorts last, so it only produces
candidate pairs for texts that are similar on the boilerplate alone.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.llm import arrays
from chequered.llm.minhash import hash_word_ngrams
from chequered.operators.joins import attach
from chequered.sources.scratch import Stage

_NGRAMS_PER_BATCH = 200_000
_PREFIX_SCHEMA = "node long, bucket long, grams long, room long, lead boolean"

# Relax the bounds enough to absorb floating-point rounding error.
_TOLERANCE_FACTOR = 1 + 1e-9


def build_prefix_buckets(
    texts: DataFrame, ngram_size: int, threshold: float, materialize: Stage
) -> DataFrame:
    """Return `node`, `bucket`, the bucket's node `count`, and whether the node is a `lead` in it.

    Any two `texts` (`node`, `grams`, `text`, `crowd`) that meet the threshold share a bucket in
    which at least one is a lead, so pairs of non-leads in a bucket need not be compared.

    N-gram counts are pre-aggregated in bounded batches (`lot`) within each `crowd`, so common
    n-grams are shuffled once per batch instead of once per text. `crowd` never affects the result.
    """
    batch_counts = texts.groupBy("crowd").agg(
        F.ceil(F.sum("grams") / _NGRAMS_PER_BATCH).alias("parts")
    )
    batch_id = F.xxhash64("crowd", F.pmod(F.xxhash64("node"), "parts")).alias("lot")
    batches = materialize(
        attach(texts, batch_counts, ["crowd"]).select(batch_id, "node", "text")
    ).groupBy("lot")
    partial_counts = materialize(
        batches.applyInArrow(
            lambda batch: _count_ngram_frequencies(batch, ngram_size),
            "lot long, bucket long, n long",
        )
    )
    shared_ngrams = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("n").alias("count"))
        .filter("count > 1")
    )
    cogrouped = batches.cogroup(
        attach(partial_counts, shared_ngrams, ["bucket"], "inner").groupBy("lot")
    )
    prefixes = materialize(
        cogrouped.applyInArrow(
            lambda batch, ngram_counts: _prefixes(
                batch, ngram_counts, ngram_size, threshold
            ),
            _PREFIX_SCHEMA,
        )
    )
    bucket_stats = prefixes.groupBy("bucket").agg(
        F.count("*").alias("count"),
        F.expr("min(grams) FILTER (WHERE lead) AS smallest_lead"),
        F.expr("max(room) FILTER (WHERE lead) AS most_room"),
    )
    return (
        attach(
            prefixes,
            bucket_stats.filter("count > 1 AND most_room IS NOT NULL"),
            ["bucket"],
            "inner",
        )
        .filter("room >= smallest_lead AND grams <= most_room")
        .select("node", "bucket", "count", "lead")
    )


def _encode_ngram_sets(batch: pa.Table, ngram_size: int) -> tuple[np.ndarray, ...]:
    """Return a batch's sorted distinct n-grams, and each set member's row index and n-gram ID."""
    ngrams, offsets = hash_word_ngrams(batch["text"], ngram_size)
    vocabulary, ngram_ids = np.unique(ngrams.view(np.int64), return_inverse=True)
    return vocabulary, *np.divmod(
        np.unique(arrays.offsets_to_row_indices(offsets) << 32 | ngram_ids), 1 << 32
    )


def _count_ngram_frequencies(batch: pa.Table, ngram_size: int) -> pa.Table:
    vocabulary, _, ngram_ids = _encode_ngram_sets(batch, ngram_size)
    batch_ids = pa.repeat(batch["lot"][0], len(vocabulary))
    return pa.table(
        {"lot": batch_ids, "bucket": vocabulary, "n": np.bincount(ngram_ids)}
    )


def _prefixes(
    batch: pa.Table, shared_ngrams: pa.Table, ngram_size: int, threshold: float
) -> pa.Table:
    """Return each text's shared prefix n-grams, with the maximum size of a match as `room`."""
    vocabulary, rows, ngram_ids = _encode_ngram_sets(batch, ngram_size)
    doc_freqs = np.ones(len(vocabulary), np.int64)
    doc_freqs[np.searchsorted(vocabulary, shared_ngrams["bucket"].to_numpy())] = (
        shared_ngrams["count"].to_numpy()
    )
    ngram_ids = ngram_ids[np.lexsort([ngram_ids, doc_freqs[ngram_ids], rows])]

    sizes_by_row = np.bincount(rows)
    set_size = sizes_by_row[rows]
    max_overlap = (
        np.cumsum(sizes_by_row)[rows] - np.arange(len(rows))
    ) * _TOLERANCE_FACTOR
    max_match_size = (max_overlap * (1 + threshold) / threshold).astype(
        np.int64
    ) - set_size
    columns = [
        batch["node"].take(rows),
        vocabulary[ngram_ids],
        set_size,
        max_match_size,
        max_match_size >= set_size,
    ]
    prefixes = pa.table(columns, ["node", "bucket", "grams", "room", "lead"])
    return prefixes.filter(
        (doc_freqs[ngram_ids] > 1) & (max_overlap >= threshold * set_size)
    )
