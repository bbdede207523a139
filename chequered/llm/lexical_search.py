"""Exact BM25 top-k search over a lexical index, using integer scores for deterministic results.

Only postings for the query terms are read from the index. IDF weights use corpus-wide statistics.
Queries are hash-partitioned into blocks, and each (block, shard) pair, or *tile*, is ranked
separately, so neither a large query set nor a very common term can overload a task. A task reuses
each query's kth score as a threshold, so later shards need fewer accumulators and emit fewer rows.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chequered.errors import InputError
from chequered.llm import arrays
from chequered.llm.accumulators import ScoreAccumulators, TopKThresholds, Postings
from chequered.llm.lexical_index import LexicalIndex, extract_terms
from chequered.operators.joins import attach
from chequered.operators.ranking import top_rows
from chequered.session import shuffle_partitions
from chequered.sources.scratch import stage, workspace


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring with k1 in tenths and b in percent. A score is 10^9 times the sum, over the
    query's distinct terms, of idf * tf / (tf + k1 * (1 - b + b * length / mean length)).
    """

    k1_tenths: int = 20
    b_percent: int = 50

    @staticmethod
    def weight(doc_freq: Column, n_docs: int) -> Column:
        """Return the IDF for a given document frequency, scaled by 1000."""
        return F.floor(1000 * F.ln(F.lit(2.0 * n_docs + 2) / (2 * doc_freq + 1)))

    def damping(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return each document's length normalization term in the denominator, scaled by 1000."""
        # Use Python integers because the product overflows 64 bits on a very large corpus.
        relative_lengths = lengths.astype(object) * (self.b_percent * n_docs) // n_terms
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )

    @staticmethod
    def saturation(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return the term frequency saturation factor, scaled by 10^6."""
        return 10**9 * counts // (1000 * counts + damping)


def search_top_documents(
    index: LexicalIndex,
    queries: DataFrame,
    k: int = 50,
    scoring: Bm25 = Bm25(),
    block_terms: int = 50_000,
) -> DataFrame:
    """Return the top `k` documents with a positive score for each of `queries` (`item_id`, `text`).

    The output has `item_id`, a 1-based `rank`, `doc_id` and `score`. Ties are broken by ascending
    doc_id, nulls last; duplicate documents are ranked separately. `block_terms` is the approximate
    number of query terms per block and does not affect the result.

    Rows with the same `item_id`, including null, are merged into one query of their distinct
    terms. Queries are never truncated. Null, empty and unmatched queries produce no rows. Other
    columns are ignored, and an empty table or index gives an empty result.
    """
    if k < 1:
        raise InputError("k must be at least 1")
    spark = queries.sparkSession
    ranker = _TileRanker(k, scoring, index.n_docs, index.n_terms)
    result_schema = f"item_id {queries.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
    with workspace(spark) as materialize:
        term = F.explode(extract_terms(F.col("text"))).alias("term")
        item_terms = materialize(queries.select("item_id", term).distinct())
        n_blocks = max(math.ceil(item_terms.count() / block_terms), 1)
        postings = materialize(
            index.postings().join(item_terms.select("term").distinct(), "term")
        )
        query_terms = _build_query_terms(item_terms, postings, n_blocks, index.n_docs)
        shards = index.shards().withColumn(
            "block", F.expr(f"explode(sequence(0, {n_blocks - 1}))")
        )
        grouped_postings, grouped_shards = (
            df.repartition(shuffle_partitions(spark), "block", "shard").groupBy(
                "block", "shard"
            )
            for df in (attach(postings, query_terms, ["term"], "inner"), shards)
        )
        candidates = grouped_postings.cogroup(grouped_shards).applyInArrow(
            lambda terms, shard_docs: ranker.rank(terms, shard_docs), result_schema
        )
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        ranked = top_rows(candidates, ["item_id"], order, k, "rank")
        return stage(ranked.select("item_id", "rank", "doc_id", "score"))


def _build_query_terms(
    item_terms: DataFrame, postings: DataFrame, n_blocks: int, n_docs: int
) -> DataFrame:
    """Return the IDF `weight` and query `items` per `term` and `block`, for positive weights."""
    weight = Bm25.weight(F.sum(F.size("places")), n_docs).alias("weight")
    weights = postings.groupBy("term").agg(weight).filter("weight > 0")
    block = F.pmod(F.hash("item_id"), F.lit(n_blocks)).alias("block")
    items = F.collect_list(F.struct("item_id"))["item_id"].alias("items")
    return item_terms.groupBy("term", block).agg(items).join(weights, "term")


class _TileRanker:
    """Ranks a task's tiles, which arrive ordered by block. Each task has its own instance."""

    def __init__(self, k: int, scoring: Bm25, n_docs: int, n_terms: int):
        self._k = k
        self._scoring = scoring
        self._corpus = (n_docs, n_terms or 1)
        self._block = None
        self._floors = TopKThresholds(k)

    def rank(self, terms: pa.Table, shard_docs: pa.Table) -> pa.Table:
        """Return each query's top `k` documents in a shard that can still make the global top k."""
        if (block := shard_docs["block"][0].as_py()) != self._block:
            self._block, self._floors = block, TopKThresholds(self._k)
        doc_ids = shard_docs["doc_ids"][0].values
        damping = self._scoring.damping(
            shard_docs["lengths"][0].values.to_numpy(), *self._corpus
        )
        tie_order = pc.rank(doc_ids).to_numpy()
        item_ids, query_postings = _group_postings_by_query(
            terms, self._scoring, damping
        )

        accumulators = ScoreAccumulators(len(doc_ids))
        results = [np.empty((3, 0), np.int64)]
        for query_idx, item_id in enumerate(item_ids.to_pylist()):
            doc_indices, scores = accumulators.rank(
                query_postings[query_idx], self._k, self._floors.of(item_id)
            )
            top_k = np.lexsort([tie_order[doc_indices], -scores])[: self._k]
            self._floors.add(item_id, scores[top_k])
            results.append(
                np.stack(
                    [np.full(len(top_k), query_idx), doc_indices[top_k], scores[top_k]]
                )
            )
        query_idx, doc_indices, scores = np.concatenate(results, axis=1)
        columns = item_ids.take(query_idx), doc_ids.take(doc_indices), scores
        return pa.table(columns, names=["item_id", "doc_id", "score"])


def _group_postings_by_query(
    terms: pa.Table, scoring: Bm25, damping: np.ndarray
) -> tuple[pa.Array, list[list[Postings]]]:
    """Return a tile's item IDs and the posting lists for each item, rarest term first."""
    terms = terms.sort_by([("weight", "descending"), ("term", "ascending")])
    posting_lists = _score_postings(terms, scoring, damping)
    encoded_items = (
        pc.list_flatten(terms["items"]).combine_chunks().dictionary_encode("encode")
    )
    term_indices = pc.list_parent_indices(terms["items"]).to_pylist()
    query_postings = [[] for _ in encoded_items.dictionary]
    for query_idx, term_idx in zip(
        encoded_items.indices.to_pylist(), term_indices, strict=True
    ):
        if posting_lists[term_idx].bound:
            query_postings[query_idx].append(posting_lists[term_idx])
    return encoded_items.dictionary, query_postings


def _score_postings(
    terms: pa.Table, scoring: Bm25, damping: np.ndarray
) -> list[Postings]:
    """Score each term's postings once for all queries, dropping postings that score 0."""
    doc_indices, offsets = arrays.flatten_list_array(terms["places"])
    term_freqs = arrays.flatten_list_array(terms["counts"])[0].astype(np.int64)
    weights = np.repeat(terms["weight"].to_numpy(), np.diff(offsets))
    scores = weights * scoring.saturation(term_freqs, damping[doc_indices])
    nonzero = np.flatnonzero(scores)
    doc_indices, scores = doc_indices[nonzero].astype(np.intp), scores[nonzero]
    return [
        Postings(
            doc_indices[start:end],
            scores[start:end],
            int(scores[start:end].max(initial=0)),
        )
        for start, end in pairwise(np.searchsorted(nonzero, offsets).tolist())
    ]
