"""Web archives stored as seekable Zstandard bundles, with an index from record ID to location.

    <folder>/bundles/<content hash>.warc.zst   frames of complete WARC records, then a seek table
    <folder>/index.parquet                     each record's bundle, frame and offset in that frame

Tasks write the bundles and Spark commits the index, so an archive contains exactly the indexed
records, regardless of task retries. Executors access the folder through Arrow file systems.
"""

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.errors import InputError, opening
from chequered.llm import arrays
from chequered.llm.frames import ddl_to_arrow_schema
from chequered.llm.seekable import BundleReader, BundleWriter, RecordLocation
from chequered.llm.warc_records import (
    RECORD_SCHEMA,
    parse_record,
    plan_records,
    serialize_record,
)
from chequered.operators.joins import attach
from chequered.session import shuffle_partitions
from chequered.sources import folders
from chequered.sources.scratch import workspace
from chequered.sources.tables import table_path

_INDEX_SCHEMA = (
    "record_id string, page_id long, revisit boolean, "
    "frame int, offset long, length long, bundle string"
)
_CONSECUTIVE_FRAMES = 4
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class BundleConfig:
    """Bundle size and compression settings. None of them affects the records that are read back.

    A lookup decompresses about `frame_bytes`; larger frames compress better. A bundle rolls over at
    `bundle_bytes` on disk or at `bundle_records`, which caps the index entries buffered per task.
    """

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 1 << 30
    bundle_records: int = 100_000
    level: int = 3


@dataclass(frozen=True)
class Archive:
    """Reader for an archive written to `folder` by `write_archive`."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        """Return one row per record with its `record_id`, `page_id`, `revisit` and location."""
        path = table_path(self.folder, "index")
        with opening(path):
            return self.spark.read.schema(_INDEX_SCHEMA).parquet(path)

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the records for the given index `entries` (default all), without resolving revisits.

        A revisit has `refers_to_record` and no `payload`. Only index entries are shuffled, so that
        each frame is opened once and a bundle of any size is split across tasks. A corrupt bundle
        fails the job.
        """
        entries = self.index() if entries is None else entries
        frame_group = F.floor(F.col("frame") / _CONSECUTIVE_FRAMES)
        read_partition = partial(
            _read_records,
            _bundle_folder_uri(self.spark, self.folder),
            ddl_to_arrow_schema(RECORD_SCHEMA),
        )
        return (
            entries.select("bundle", *RecordLocation._fields)
            .repartition(shuffle_partitions(self.spark), "bundle", frame_group)
            .sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(read_partition, RECORD_SCHEMA)
        )

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Fetch records by `record_id`, resolving revisits to their original payloads."""

        def read_by_ids(ids: DataFrame) -> DataFrame:
            return self.read(self.index().join(ids, "record_id", "left_semi"))

        records = read_by_ids(record_ids.select("record_id"))
        originals = (
            read_by_ids(
                records.select(F.col("refers_to_record").alias("record_id")).distinct()
            )
            .selectExpr("record_id AS refers_to_record", "payload AS original")
            .distinct()
        )
        joined = attach(records, originals, ["refers_to_record"])
        return joined.withColumn("payload", F.coalesce("payload", "original")).drop(
            "original"
        )


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    bundling: BundleConfig = BundleConfig(),
    captured_at: datetime | None = None,
) -> Archive:
    """Write one record for each row of `pages` (`page_id`, `url`, `html`) to a new archive.

    The payload is the UTF-8 encoded HTML. Payloads of at least `min_revisit_bytes` are
    deduplicated: the lowest `page_id` becomes a response record and the others become revisits of
    it. Records are timestamped with `captured_at`, which defaults to now. Raises `InputError` if
    the folder already contains an archive.

    Null HTML is treated as empty. Null or empty URLs are read back as null; in other URLs, spaces,
    control and non-ASCII characters are percent-encoded. Null IDs sort last, and ties are broken by
    hash. Exact duplicate rows are each written as the same record with the same ID. A page is never
    split across frames. Other columns are ignored, and empty input gives an archive with no bundles.
    """
    spark = pages.sparkSession
    index_path = table_path(folder, "index")
    if folders.exists(spark, index_path):
        raise InputError(f"{folder} holds an archive already")
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)
    bundles_uri = _bundle_folder_uri(spark, folder)
    write_partition = partial(
        _write_bundles,
        bundles_uri,
        bundling,
        captured_at,
        ddl_to_arrow_schema(_INDEX_SCHEMA),
    )
    with workspace(spark) as materialize:
        plan_records(pages, min_revisit_bytes, materialize).mapInArrow(
            write_partition, _INDEX_SCHEMA
        ).write.parquet(index_path)
    return Archive(spark, folder)


def _bundle_folder_uri(spark: SparkSession, folder: str) -> str:
    return folders.qualify_path(spark, f"{folder}/bundles")


def _write_bundles(
    folder: str,
    bundling: BundleConfig,
    captured_at: datetime,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[rows]
        for batch in batches
        for rows in arrays.iter_text_chunks(batch["payload"])
    )
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    for first_page in pages:
        writer = BundleWriter(folder, bundling.frame_bytes, bundling.level)
        entries = []
        for page in islice(chain([first_page], pages), bundling.bundle_records):
            location = writer.add(serialize_record(page, captured_at))
            entries.append(
                (page["record_id"], page["page_id"], bool(page["original"]), *location)
            )
            if writer.size >= bundling.bundle_bytes:
                break
        bundle_names = [writer.finish(".warc.zst")] * len(entries)
        yield pa.record_batch([*zip(*entries, strict=True), bundle_names], schema)


def _read_records(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    entries = chain.from_iterable(
        zip(*b.to_pydict().values(), strict=True) for b in batches
    )
    for bundle, bundle_entries in groupby(entries, itemgetter(0)):
        with closing(BundleReader(f"{folder}/{bundle}")) as reader:
            for _, *location in bundle_entries:
                record = reader.read(RecordLocation(*location))
                records.append(parse_record(record))
                buffered_bytes += len(record)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)
