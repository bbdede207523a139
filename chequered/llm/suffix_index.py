"""A persistent, incremental suffix index organised into levels by the logarithmic method.

Each new batch gets its own suffix array, which is merge-scanned against every level. Levels with
equal batch counts are then merged (Bentley and Saxe, 1980), so n batches occupy at most log2(n) + 1
levels, and a suffix is rewritten at most that many times. Each batch adds one version directory:

    version=<n>/texts      the batch's documents
    version=<n>/passages   their distinct passages around suffix heads that occur more than once
    version=<n>/suffixes   the sharded, sampled suffix array of the level that the batch completes

Passages around matching heads are partitioned into shards. Within each shard, new passages are
compared byte for byte against full suffix arrays of the earlier ones (see `suffix_levels`).
"""

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.errors import InputError
from chequered.llm import passages
from chequered.llm.bloom import BloomFilter
from chequered.llm.sampled_suffixes import (
    BUNDLES_SCHEMA,
    PAGES_SCHEMA,
    SCAN_RESULT_SCHEMA,
    sample_suffixes,
    scan_shard,
    split_pages,
)
from chequered.llm.suffix_levels import search_shard
from chequered.operators.joins import semi_join
from chequered.session import shuffle_partitions
from chequered.sources import folders
from chequered.sources.scratch import Stage, stage, workspace
from chequered.sources.versions import iter_committed_versions, new_version

_TEXTS_SCHEMA = "place long, key long, text binary"
_PASSAGES_SCHEMA = "anchor long, passage binary"
_MATCHES_SCHEMA = "keys array<long>, anchors array<long>"
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}
_PARQUET_WRITE_OPTIONS |= {
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": False,
}

# A shard of sampled suffixes covers this many times as much text as a shard of passages.
_SAMPLED_SHARD_FACTOR = 8


class Level(NamedTuple):
    path: str
    batches: int


class SuffixIndex:
    """A new or existing suffix index stored in `folder`. Supports only one writer at a time.

    Detects duplicate substrings of at least `min_bytes`. Each task compares about `shard_bytes` of
    passages and sorts `batch_size` suffixes at a time; neither setting affects the result. With
    `lasting=False`, merged levels are deleted sooner, but a failed batch leaves the index unusable.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_bytes: int = 100,
        shard_bytes: int = 2 << 20,
        batch_size: int = 1 << 16,
        lasting: bool = True,
    ):
        self._spark = spark
        self._folder = folder
        self._shard_bytes = shard_bytes
        self._windows = passages.WindowConfig(
            min_bytes, of_words=False, within_document=True
        )
        self._search = partial(search_shard, min_bytes, batch_size)
        self._lasting, self._own_versions = lasting, set()
        if any(self._noted(level, "min_bytes") != min_bytes for level in self.levels()):
            raise InputError(
                f"the index in {folder} is not one for repeats of {min_bytes} bytes"
            )

    def levels(self) -> list[Level]:
        """Return the active levels, largest first: one per set bit in the batch count."""
        paths, levels = self._batches(), []
        while paths:
            size = len(paths) & -len(paths)
            levels.insert(0, Level(paths[-1], size))
            del paths[-size:]
        return levels

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return its duplicate spans for `passages.join_removed_spans`.

        The batch is committed only once fully written, so a failed batch can be retried.
        Superseded levels are deleted only if this instance wrote them.
        """
        levels = self.levels()
        merged_levels = [
            level for i, level in enumerate(reversed(levels)) if level.batches == 1 << i
        ]
        spark, window_config = self._spark, self._windows
        with workspace(spark, **_PARQUET_WRITE_OPTIONS) as materialise, new_version(
            spark, self._folder
        ) as path:
            texts = _stored(passages.select_document_texts(docs), f"{path}/texts")
            self._scan(texts, levels, len(merged_levels), path)
            if not self._lasting:
                self._clear_away(merged_levels)

            shared_anchors = materialise(
                passages.group_anchors_by_document(self._matches(path, "new"))
            )
            doc_passages = materialise(
                passages.extract_shared_passages(texts, shared_anchors, window_config)
            )
            candidates = _stored(
                passages.deduplicate_passages(doc_passages), f"{path}/passages"
            )
            if levels:
                candidates = candidates.unionByName(
                    self._earlier_passages(path, materialise)
                )
            search_args = window_config, self._search, self._shard_bytes, materialise
            spans = stage(
                passages.repeated_spans(doc_passages, candidates, *search_args)
            )
            for part in ("new", "old"):
                folders.remove(spark, f"{path}/suffixes/part={part}")
        self._own_versions.add(path)
        self._clear_away(merged_levels)
        return spans

    def _clear_away(self, levels: list[Level]) -> None:
        for path in self._own_versions & {level.path for level in levels}:
            folders.remove(self._spark, f"{path}/suffixes")

    def _scan(
        self, texts: DataFrame, levels: list[Level], n_merged: int, path: str
    ) -> None:
        """Write the new level's suffix array and matches. Shard count doubles as the index grows."""
        total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
        total_bytes += sum(self._noted(level, "bytes") for level in levels[-1:])
        min_shard_counts = total_bytes / (
            _SAMPLED_SHARD_FACTOR * self._shard_bytes
        ), shuffle_partitions(self._spark)
        level_shard_counts = [self._noted(level, "shards") for level in levels]
        n_shards = 2 ** math.ceil(
            math.log2(max(*min_shard_counts, *level_shard_counts))
        )

        sample, split = (
            partial(f, self._windows, n_shards) for f in (sample_suffixes, split_pages)
        )
        bundles = texts.select("key", "text").mapInArrow(sample, BUNDLES_SCHEMA)
        for level_idx, level in enumerate(levels):
            pages = self._read(PAGES_SCHEMA, [f"{level.path}/suffixes/part=pages"])
            pages = (
                pages
                if level_shard_counts[level_idx] == n_shards
                else pages.mapInArrow(split, PAGES_SCHEMA)
            )
            bundles = bundles.unionByName(
                pages.withColumn("level", F.lit(level_idx)), True
            )

        window_config = self._windows
        first_merged = len(levels) - n_merged
        by_shard = bundles.repartitionById(n_shards, "shard").groupBy("shard")
        scanned = by_shard.applyInArrow(
            lambda shard: scan_shard(window_config, first_merged, shard),
            SCAN_RESULT_SCHEMA,
        )
        scanned.write.options(**_PARQUET_WRITE_OPTIONS).parquet(
            f"{path}/suffixes", partitionBy="part"
        )
        for name, value in {
            "min_bytes": window_config.size,
            "bytes": total_bytes,
            "shards": n_shards,
        }.items():
            folders.write_marker(self._spark, f"{path}/_notes/{name}={value}")

    def _matches(self, path: str, part: str) -> DataFrame:
        match_arrays = self._read(_MATCHES_SCHEMA, [f"{path}/suffixes/part={part}"])
        return match_arrays.select(
            F.inline(F.arrays_zip("keys", "anchors")).alias("key", "anchor")
        )

    def _earlier_passages(self, path: str, materialise: Stage) -> DataFrame:
        """Return all passages from earlier batches that share an anchor with the new batch."""
        old_anchors = materialise(
            passages.group_anchors_by_document(self._matches(path, "old"))
        )
        texts = self._read(
            _TEXTS_SCHEMA, [f"{batch}/texts" for batch in self._batches()]
        )
        texts = texts.filter(BloomFilter.of(old_anchors, "key").passes("key"))
        extracted = passages.extract_shared_passages(
            texts, old_anchors, self._windows
        ).select(F.inline("passages"))
        stored = self._read(
            _PASSAGES_SCHEMA, [f"{batch}/passages" for batch in self._batches()]
        )
        stored = semi_join(
            stored, self._matches(path, "new").drop("key").distinct(), ["anchor"]
        )
        return materialise(
            passages.mark_passages_as_earliest(
                stored.union(extracted.select(stored.columns))
            )
        )

    def _batches(self) -> list[str]:
        return list(iter_committed_versions(self._spark, self._folder))[::-1]

    def _noted(self, level: Level, name: str) -> int:
        return folders.list_int_partition_values(
            self._spark, f"{level.path}/_notes", name
        )[0]

    def _read(self, schema: str, paths: list[str]) -> DataFrame:
        """Read Parquet from `paths`, skipping missing ones as empty partitions have no directory."""
        paths = [path for path in paths if folders.exists(self._spark, path)]
        return self._spark.read.schema(schema).parquet(*paths)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
