"""Base class for checkpointed streaming jobs that read landing directories and write tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chequered.session import run_concurrently
from chequered.sources.schemas import Schema, to_ddl
from chequered.sources.tables import nan_as_null
from chequered.streaming.upsert_table import UpsertTable

UNBOUNDED_DURATION = "36500d"


class StreamJob(ABC):
    """A streaming job that reads Parquet files from one landing directory per entry in `schemas`.

    Restarting with the same `output` resumes from the checkpoint.
    """

    schemas: Sequence[Schema]

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Transform the input streams and return the writer for the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self,
        *landing: str,
        every: str | None = None,
        max_files: int | None = None,
        max_file_age: str = UNBOUNDED_DURATION,
    ) -> StreamingQuery:
        """Start the query with trigger interval `every`. If unset, process available files and stop.

        Files more than `max_file_age` older than the latest file are evicted from the seen-files
        cache, or skipped if never seen. Setting it bounds that cache; by default none are skipped.
        """
        streams = [
            self.spark.readStream.schema(to_ddl(schema))
            .options(**({"maxFilesPerTrigger": max_files} if max_files else {}))
            .option("maxFileAge", max_file_age)
            .parquet(path)
            .transform(nan_as_null)
            for schema, path in zip(self.schemas, landing, strict=True)
        ]
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def backfill(self, *tables: DataFrame, deliveries: int = 3) -> DataFrame:
        """Replay static tables through the job and return its result.

        Rows are split by hash into `deliveries` batches, so they arrive in arbitrary order. The job
        stops after each batch and resumes from its checkpoint for the next.
        """
        landing_dirs = [
            f"{self.output}/landing/{index}" for index in range(len(tables))
        ]

        def write_batch(df: DataFrame, schema: Schema, path: str, batch: int) -> None:
            assigned_batch = F.pmod(F.xxhash64(*schema), F.lit(deliveries))
            df.select(*schema).filter(assigned_batch == batch).write.parquet(
                path, "append"
            )

        sources = list(zip(tables, self.schemas, landing_dirs, strict=True))
        for batch in range(deliveries):
            run_concurrently(
                self.spark,
                *[partial(write_batch, *source, batch) for source in sources],
            )
            self.start(*landing_dirs).awaitTermination()
        return self.result()

    def table(self, name: str, keys: Sequence[str], **options) -> UpsertTable:
        """Return the named `UpsertTable` under this job's output directory."""
        return UpsertTable(self.spark, f"{self.output}/{name}", keys, **options)


def project_schema(schema: Schema, *columns: str) -> Schema:
    """Restrict `schema` to `columns`, so that the other columns are never read."""
    return {column: schema[column] for column in columns}
