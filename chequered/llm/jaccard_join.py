"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Exact duplicates are collapsed into one *node* with a copy count.
2. Nodes are shuffled by band hash. Nodes that share an LSH *bucket* are candidates.
3. Oversized buckets are replaced by buckets from an exact `prefix_filter`, which separates texts
   that share only boilerplate.
4. A candidate's largest bucket is its primary bucket (`home`). In an oversized primary bucket, the
   nodes closest to the consensus n-gram set form a *core*. Each is compared only with the
   consensus, which proves that every pair in the core is similar.
5. Primary buckets are split into *blocks* of bounded size. A *tile* contains one block, alone or
   with a bounded subset of the smaller blocks it shares buckets with, so a pair that collides in
   many bands is verified only once. Tiles compare full n-gram sets and return one row per node.
6. Connected components group the linked nodes into clusters.

Pairs are counted but never materialised. Duplicates, cores and shared boilerplate have linear cost.
If a group's texts share even their rarest n-grams but are not close enough to one consensus, exact
counts require pairwise comparison. That cost is quadratic and is distributed across tiles.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chequered.llm import arrays
from chequered.llm.components import find_component_roots
from chequered.llm.frames import (
    add_struct_fields,
    row_digest,
    temp_column_name,
    text_digest,
    make_text_udf,
    text_or_empty,
)
from chequered.llm.jaccard_tiles import (
    find_consensus_ngrams,
    near_consensus,
    verify_tile,
)
from chequered.llm.minhash import Banding, hash_word_ngrams
from chequered.llm.prefix_filter import build_prefix_buckets
from chequered.operators.joins import attach
from chequered.operators.ranking import top_rows
from chequered.sources.scratch import Stage, stage, workspace

_CONSENSUS_SAMPLE_SIZE = 15


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose `words`-word n-gram sets reach the Jaccard `threshold`.

    A pair exactly at the threshold is found with probability `recall`, and more similar pairs with
    higher probability. Buckets larger than `crowd_texts` are prefix-filtered, and the two block
    limits bound task memory. These three settings do not affect which texts are linked.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    crowd_texts: int = 100
    block_texts: int = 1500
    block_grams: int = 600_000

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `n_links` for each (`doc_id`, `text`) row.

    `n_links` counts the other rows that meet the similarity threshold, including exact duplicates
    and repeated rows. A cluster (class) is a connected component, identified by its smallest
    doc_id. Words are split on ASCII whitespace and lowercased; a text with too few words is treated
    as a single n-gram.

    Texts are never truncated. A null, empty or blank text has no links and forms a singleton
    cluster. Null IDs sort last. Other columns are ignored, and empty input produces an empty
    result.
    """
    return _cluster_documents(docs, similarity).select(
        "doc_id", "class_id", "class_size", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest doc_id in each `jaccard_join` cluster, with all its columns.

    Ties between different rows are broken deterministically by a row hash.
    """
    join_key = temp_column_name()
    tiebreak_col = temp_column_name()
    canonical_keys = (
        _cluster_documents(docs, similarity)
        .filter("leads")
        .select(_row_key(F.col("digest")).alias(join_key))
    )
    rows = docs.withColumns(
        {join_key: _row_key(text_digest()), tiebreak_col: row_digest()}
    )
    rows = top_rows(rows, [join_key], [tiebreak_col], 1, tiebreak_col)
    return rows.join(canonical_keys, join_key, "left_semi").drop(join_key, tiebreak_col)


def _row_key(digest: Column) -> Column:
    """Combine the text digest and doc_id into one non-null key, so texts are shuffled only once."""
    return F.concat(digest, F.concat_ws("", "doc_id").cast("binary"))


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(
        "doc_id", text_digest().alias("digest"), text_or_empty().alias("text")
    )
    signature_udf = make_text_udf(
        partial(_compute_signatures, similarity.words, similarity.banding),
        "grams long, bands array<long>",
    )
    with workspace(docs.sparkSession) as keep:
        signatures = keep(add_struct_fields(texts, signature_udf("text")).drop("text"))
        nodes = keep(
            signatures.filter("grams > 0")
            .groupBy("digest", "grams", "bands")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        candidates = keep(_find_candidates(texts, nodes, similarity))
        bucketed = keep(_assign_buckets(candidates, similarity, keep))
        blocks = keep(
            _assign_blocks(_assign_cores(bucketed, candidates, similarity, keep))
        )
        edges = keep(_verify(candidates, _assign_tiles(blocks, keep), similarity))
        edges = edges.union(keep(_build_core_edges(blocks)))
        roots = find_component_roots(edges.select("node", "other"), keep)
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = keep(
            nodes.join(roots, "node", "left")
            .join(link_counts, "node", "left")
            .select(
                "digest",
                "doc_id",
                "copies",
                F.coalesce("root", "node").alias("root"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            )
        )
        return stage(_add_cluster_columns(signatures.select("doc_id", "digest"), nodes))


def _compute_signatures(words: int, banding: Banding, texts: pa.Array) -> pa.Array:
    ngrams, bounds = hash_word_ngrams(texts, words)
    ngram_counts = np.diff(bounds)
    band_hashes = banding.hashes(ngrams, np.unique(bounds))
    offsets = arrays.sizes_to_offsets((ngram_counts > 0) * banding.bands).astype(
        np.int32
    )
    bands = pa.ListArray.from_arrays(offsets, band_hashes.ravel())
    return pa.StructArray.from_arrays([ngram_counts, bands], ["grams", "bands"])


def _find_candidates(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each `node` that shares an LSH bucket with another node, along with its `text`.

    `bands` lists its shared buckets, `sparse` those within the size limit, and `crowd` the largest.
    """
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    small_bucket = F.when(
        F.col("count") <= similarity.crowd_texts, F.struct("bucket", "count")
    )
    candidates = (
        attach(members, shared_buckets, ["bucket"], "inner")
        .groupBy("node")
        .agg(
            F.collect_list("bucket").alias("bands"),
            F.collect_list(small_bucket).alias("sparse"),
            F.max(F.struct("count", "bucket"))["bucket"].alias("crowd"),
        )
        .join(nodes.drop("bands"), "node")
    )
    return attach(texts, candidates, ["doc_id", "digest"], "inner").dropDuplicates(
        ["node"]
    )


def _assign_buckets(
    candidates: DataFrame, similarity: SimilarityConfig, keep: Stage
) -> DataFrame:
    """Return each remaining candidate `node` with its `buckets` and primary bucket (`home`).

    `load` is the fraction of a block's capacity that the node uses.
    """
    members = candidates.select("node", F.inline("sparse"), F.lit(True).alias("lead"))
    in_oversized_buckets = candidates.filter("size(sparse) < size(bands)")
    if not in_oversized_buckets.isEmpty():
        prefix_buckets = build_prefix_buckets(
            in_oversized_buckets, similarity.words, similarity.threshold, keep
        )
        members = members.union(prefix_buckets)
    load = F.greatest(
        F.col("grams") / similarity.block_grams, F.lit(1 / similarity.block_texts)
    )
    node_loads = candidates.select(
        "node", "copies", load.cast("decimal(20, 9)").alias("load")
    )
    return (
        members.groupBy("node")
        .agg(
            F.max(F.struct("lead", "count", "bucket")).alias("home"),
            F.collect_list(F.struct("bucket", "lead")).alias("buckets"),
        )
        .join(node_loads, "node")
        .withColumns({"home": F.xxhash64("home"), "leads": F.col("home.lead")})
    )


def _assign_cores(
    bucketed: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    keep: Stage,
) -> DataFrame:
    """Add `core`, set to `home` for nodes near the consensus of a bucket that exceeds one block."""
    bucket_loads = (
        bucketed.filter("leads").groupBy("home").agg(F.sum("load").alias("load"))
    )
    members = keep(
        bucketed.join(bucket_loads.filter("load > 1"), "home", "left_semi").select(
            "node", "home"
        )
    )
    if members.isEmpty():
        return bucketed.withColumn("core", F.lit(None).cast("long"))
    members = keep(candidates.select("node", "digest", "text").join(members, "node"))
    consensus_udf = F.arrow_udf(
        lambda texts: find_consensus_ngrams(similarity.words, texts), "array<long>"
    )
    centres = keep(
        top_rows(members, ["home"], ["digest"], _CONSENSUS_SAMPLE_SIZE, "choice")
        .groupBy("home")
        .agg(consensus_udf(F.collect_list("text")).alias("centre"))
    )
    near_consensus_udf = make_text_udf(
        partial(near_consensus, similarity.words, similarity.threshold), "boolean"
    )
    core_members = members.join(centres, "home").filter(
        near_consensus_udf("text", "centre")
    )
    return bucketed.join(
        keep(core_members.select("node", F.col("home").alias("core"))), "node", "left"
    )


def _build_core_edges(blocks: DataFrame) -> DataFrame:
    """Connect each core node to its core's smallest node, counting the other nodes' documents as links."""
    members = blocks.filter(F.isnotnull("core"))
    cores = members.groupBy("core").agg(
        F.min("node").alias("other"), F.sum("copies").alias("size")
    )
    return members.join(cores, "core").selectExpr(
        "node", "other", "size - copies AS links"
    )


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Assign each candidate to a `block`. Each core gets dedicated blocks."""
    candidates = candidates.withColumn("home", F.xxhash64("home", "core"))
    block_counts = candidates.groupBy("home").agg(
        F.ceil(F.sum("load")).cast("long").alias("parts")
    )
    block_id = F.xxhash64("home", F.pmod(F.xxhash64("node"), "parts")).alias("block")
    columns = ["node", "copies", "buckets", "load", "core", "leads"]
    return attach(candidates, block_counts, ["home"]).select(*columns, block_id)


def _visits(blocks: DataFrame, keep: Stage) -> DataFrame:
    """Pair each `block` and its `load` with every larger block (`host`) that shares a bucket.

    Blocks from the same core are not paired.
    """
    block_loads = blocks.groupBy("block").agg(F.sum("load").alias("load"))
    block_buckets = blocks.select("block", "core", F.inline("buckets"))
    block_buckets = block_buckets.groupBy("block", "core", "bucket").agg(
        F.max("lead").alias("lead")
    )
    group_keys = ["bucket", "core", "lead"]
    host_struct = F.struct("load", "block").alias("host")
    hosts = keep(
        block_buckets.join(block_loads, "block").select(*group_keys, host_struct)
    )
    # Join on each bucket's distinct groups first, to avoid generating same-core or no-lead pairs.
    guests = hosts.selectExpr(
        "bucket", "core AS own_core", "lead AS own_lead", "host AS visitor"
    )
    guests = guests.join(hosts.select(group_keys).distinct(), "bucket")
    guests = guests.filter("(own_core = core) IS NOT TRUE AND (own_lead OR lead)")
    return (
        attach(guests, hosts, group_keys, "inner")
        .filter("visitor < host")
        .select(F.col("host.block").alias("host"), "visitor.*")
        .distinct()
    )


def _assign_tiles(blocks: DataFrame, keep: Stage) -> DataFrame:
    """Assign each `node` to tiles keyed by (`host`, `turn`). `guest` flags nodes from other blocks.

    Turn 0 compares a block with itself, and is skipped for cores and blocks without a lead. Later
    turns compare it with guest nodes.
    """
    block_pairs = keep(_visits(blocks, keep))
    turn_counts = block_pairs.groupBy("host").agg(
        F.ceil(F.sum("load")).cast("long").alias("turns")
    )
    first_turn = F.expr("bigint(core IS NOT NULL OR NOT leads)")
    last_turn = F.coalesce("turns", F.lit(0))
    hosts = blocks.withColumnRenamed("block", "host").join(turn_counts, "host", "left")
    all_turns = F.explode(
        F.when(first_turn <= last_turn, F.sequence(first_turn, last_turn))
    ).alias("turn")
    hosts = hosts.select("node", "host", all_turns, F.lit(False).alias("guest"))
    guests = blocks.select("node", "block").join(
        block_pairs.join(turn_counts, "host"), "block"
    )
    guest_turn = F.pmod(F.xxhash64("host", "node"), "turns") + 1
    return hosts.union(guests.select("node", "host", guest_turn, F.lit(True)))


def _verify(
    candidates: DataFrame, seats: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify each tile, returning every linked `node`, its `links` count and a connected `other`."""
    words = similarity.words
    threshold = similarity.threshold
    return (
        seats.join(candidates.select("node", "copies", "bands", "text"), "node")
        .groupBy("host", "turn")
        .applyInArrow(
            lambda tile: verify_tile(tile, words, threshold),
            "node long, other long, links long",
        )
    )


def _add_cluster_columns(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add each row's cluster ID, cluster size and link count. `leads` flags the canonical rows."""
    canonical_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias(
        "first"
    )
    clusters = nodes.groupBy("root").agg(
        canonical_doc, F.sum("copies").alias("class_size")
    )
    nodes = attach(nodes, clusters, ["root"]).select(
        "digest", "first", "class_size", "n_links"
    )
    is_blank = F.isnull("first")
    return attach(rows, nodes, ["digest"]).select(
        "doc_id",
        "digest",
        F.when(is_blank, F.col("doc_id"))
        .otherwise(F.col("first.doc_id"))
        .alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (is_blank | F.expr("doc_id <=> first.doc_id AND digest = first.digest")).alias(
            "leads"
        ),
    )
