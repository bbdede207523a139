"""Match a corpus against a set of benchmark items too large for a single automaton.

The items are partitioned into shards. Every window of an item contains a short prefilter n-gram
(the `cue` column), so a text can only match in shards with which it shares such an n-gram.

1. A bounded-size Bloom filter over all prefilter n-grams filters the corpus n-grams map-side.
2. The remaining n-grams are joined with the item n-grams to route each distinct text to its shards.
3. A task builds a shard's automaton and streams a bounded block of the shard's texts through it.

The corpus is scanned twice here, regardless of the number of shards. A saturated Bloom filter makes
the join larger but never drops a match.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.llm import arrays
from chequered.llm.bloom import BloomFilter
from chequered.llm.frames import ddl_to_arrow_schema, text_digest, make_text_udf
from chequered.llm.item_matcher import (
    MATCH_SCHEMA,
    ItemMatcher,
    MatchThresholds,
    tokenize_and_hash,
)
from chequered.operators.joins import attach
from chequered.sources.scratch import Stage, stage, workspace

_PREFILTER_NGRAM_SIZE = 8
_PREFILTER_NGRAMS_TYPE = "array<struct<size: int, cue: long>>"

# Size of a text block as a multiple of the shard size, to amortise building the automaton.
_SHARDS_PER_BLOCK = 4


def find_matches_by_text(
    docs: DataFrame,
    items: DataFrame,
    limits: MatchThresholds,
    n_shards: int,
    shard_bytes: int,
) -> DataFrame:
    """Return the unmerged `item_ids` and `removed_spans` for each text `digest` with a match."""
    texts = docs.select(text_digest().alias("digest"), "text")
    schema = ddl_to_arrow_schema(MATCH_SCHEMA)
    with workspace(docs.sparkSession) as keep:
        items = keep(
            items.withColumn("shard", F.pmod(F.xxhash64("*"), F.lit(n_shards)))
        )
        routed = attach(
            texts,
            keep(_route_texts_to_shards(texts, items, limits, keep)),
            ["digest"],
            "inner",
        )
        routed = keep(routed.dropDuplicates(["digest"]))
        routed = routed.select("digest", "text", F.explode("shards").alias("shard"))

        n_blocks = F.ceil(
            (F.sum(F.octet_length("text")) + 1) / (_SHARDS_PER_BLOCK * shard_bytes)
        )
        block_counts = keep(
            routed.groupBy("shard").agg(F.least(n_blocks, F.count("*")).alias("blocks"))
        )
        block_id = F.pmod(F.xxhash64("digest"), "blocks")
        all_block_ids = F.explode(
            F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
        )
        routed = attach(routed, block_counts, ["shard"]).withColumn("block", block_id)
        items = attach(items, block_counts, ["shard"], "inner").withColumn(
            "block", all_block_ids
        )
        matches = (
            routed.drop("blocks")
            .groupBy("shard", "block")
            .cogroup(items.groupBy("shard", "block"))
            .applyInArrow(
                lambda block, shard: _match_block(
                    block, ItemMatcher(shard, limits), schema
                ),
                f"digest binary, {MATCH_SCHEMA}",
            )
        )
        agg_exprs = [
            F.flatten(F.collect_set(name)).alias(name) for name in schema.names
        ]
        return stage(
            matches.filter("size(item_ids) > 0").groupBy("digest").agg(*agg_exprs)
        )


def _route_texts_to_shards(
    texts: DataFrame, items: DataFrame, limits: MatchThresholds, keep: Stage
) -> DataFrame:
    """Map each `digest` to the `shards` sharing a prefilter n-gram, omitting texts with none."""
    item_ngrams_udf = make_text_udf(
        partial(_select_item_ngrams, limits), _PREFILTER_NGRAMS_TYPE
    )
    item_ngrams = items.select("shard", item_ngrams_udf("text").alias("cues"))
    item_ngrams = keep(item_ngrams.select("shard", F.inline("cues")).distinct())
    (sizes,) = item_ngrams.agg(F.collect_set("size")).first()

    find_candidates = partial(
        _find_candidate_ngrams, BloomFilter.of(item_ngrams, "cue"), sizes
    )
    text_ngrams = texts.select(
        "digest", make_text_udf(find_candidates, "array<long>")("text").alias("cues")
    )
    text_ngrams = text_ngrams.select("digest", F.explode("cues").alias("cue"))
    return (
        text_ngrams.join(item_ngrams, "cue")
        .groupBy("digest")
        .agg(F.collect_set("shard").alias("shards"))
    )


def _hash_prefilter_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    return arrays.mix64(arrays.hash_ngrams(word_hashes, size)).view(np.int64)


def _select_item_ngrams(
    limits: MatchThresholds, column: pa.Array
) -> list[list[tuple[int, int]]]:
    """Select just enough prefilter n-grams per item that each of its windows contains one."""
    _, words, hashes = tokenize_and_hash(column)
    results = []
    for start, end in zip(
        words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True
    ):
        window_size = limits.window(end - start)
        ngram_size = min(window_size, _PREFILTER_NGRAM_SIZE)
        ngrams = _hash_prefilter_ngrams(hashes[start:end], ngram_size)[
            :: window_size - ngram_size + 1
        ]
        results.append([(ngram_size, ngram) for ngram in ngrams.tolist()])
    return results


def _find_candidate_ngrams(
    known: BloomFilter, sizes: list[int], column: pa.Array
) -> list[list[int]]:
    _, words, hashes = tokenize_and_hash(column)
    candidates_by_row = [set() for _ in range(len(column))]
    for size in sizes:
        ngrams = _hash_prefilter_ngrams(hashes, size)
        hits = np.flatnonzero(known.may_hold(ngrams))
        rows = np.searchsorted(words.bounds, hits, "right") - 1
        for row, ngram in zip(rows.tolist(), ngrams[hits].tolist(), strict=True):
            candidates_by_row[row].add(ngram)
    return [list(candidates) for candidates in candidates_by_row]


def _match_block(block: pa.Table, matcher: ItemMatcher, schema: pa.Schema) -> pa.Table:
    texts = block["text"].combine_chunks()
    matches = [
        match
        for chunk in arrays.iter_text_chunks(texts)
        for match in matcher.matches(texts[chunk])[0]
    ]
    match_table = pa.Table.from_struct_array(pa.array(matches, pa.struct(schema)))
    return match_table.add_column(0, "digest", block["digest"])
