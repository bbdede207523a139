"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache, partial
from itertools import count

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from chequered.session import run_concurrently, settings
from chequered.sources.folders import remove

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stage = Callable[[DataFrame], DataFrame]

_active_scope_counts: Counter[SparkSession] = Counter()
_conf_restore_stacks: dict[SparkSession, ExitStack] = {}
_scopes_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only local mode may do without one."""
    scratch_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if scratch_dir:
        return scratch_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _create_local_scratch_dir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a reliable checkpoint for reuse by downstream steps."""
    _ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint several DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, *[partial(pin, df) for df in dfs])


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet. Costs more than `pin`, but gives accurate size statistics.

    A checkpoint inherits its plan's size estimate, which grows without bound in iterative joins.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "staged"))


@contextmanager
def workspace(spark: SparkSession, **options: object) -> Iterator[Stage]:
    """Yield a `stage`-like function that cleans up a job's intermediate files.

    Shuffle files are deleted as soon as their output table is written, and the tables are deleted
    on exit. Any result needed afterwards must be materialized with `pin` or `stage` inside the
    block. `options` are passed to the Parquet writer.

    Spark's eager shuffle cleanup is session-wide. While any workspace is open, other queries in
    the session also lose their shuffle files on completion and must recompute them if rerun. The
    setting is restored when the last workspace exits.
    """
    with temporary_folder(spark) as temp_dir:
        yield lambda rows: _write_and_read(
            rows, f"{temp_dir}/{uuid.uuid4().hex}", **options
        )


@contextmanager
def successive_states(spark: SparkSession, **options: object) -> Iterator[Stage]:
    """Open a `workspace` for iterative jobs that deletes each table once the next is written."""
    with temporary_folder(spark) as temp_dir:
        iterations = count()

        def write_state(rows: DataFrame) -> DataFrame:
            iteration = next(iterations)
            staged_df = _write_and_read(rows, f"{temp_dir}/{iteration}", **options)
            remove(spark, f"{temp_dir}/{iteration - 1}")
            return staged_df

        yield write_state


@contextmanager
def cached_states(
    spark: SparkSession, checkpoint_every: int
) -> Iterator[Callable[[RDD], RDD]]:
    """Yield a function that caches each iteration's RDD and checkpoints periodically.

    Use instead of `successive_states` when iterations are too numerous and short to justify a
    table write each. Caching is lazy, so each state must be evaluated before the next is passed in.

    The first state is reliably checkpointed, then one every `checkpoint_every` iterations, so lost
    partitions can be recomputed. Each checkpoint is deleted once the next is written, and the last
    is deleted on exit.
    """
    _ensure_checkpoint_dir(spark)
    iterations, cached, checkpointed = count(), [], []

    def delete_checkpoint(state: RDD) -> None:
        if checkpoint_path := state.getCheckpointFile():
            remove(spark, checkpoint_path)

    def cache_state(state: RDD) -> RDD:
        if len(cached) > 1:
            cached.pop(0).unpersist()
        if len(checkpointed) > 1 and checkpointed[-1].isCheckpointed():
            delete_checkpoint(checkpointed.pop(0))
        # Records are already pickled bytes; serializing them again would add a copy to every read.
        cached.append(state.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        if next(iterations) % checkpoint_every == 0 and not state.isCheckpointed():
            state.checkpoint()
            checkpointed.append(state)
        return state

    try:
        yield cache_state
    finally:
        for state in cached:
            state.unpersist()
        for state in checkpointed:
            delete_checkpoint(state)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a directory with `workspace` cleanup, for jobs that manage their own file layout."""
    temp_dir = new_scratch_path(spark, "work")
    try:
        with dropping_shuffle_files(spark):
            yield temp_dir
    finally:
        remove(spark, temp_dir)


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable session-wide deletion of shuffle files as each query finishes."""
    with _scopes_lock:
        if not _active_scope_counts[spark]:
            _conf_restore_stacks[spark] = ExitStack()
            _conf_restore_stacks[spark].enter_context(
                settings(spark, {_SHUFFLE_CLEANUP_KEY: "true"})
            )
        _active_scope_counts[spark] += 1
    try:
        yield
    finally:
        with _scopes_lock:
            _active_scope_counts[spark] -= 1
            if not _active_scope_counts[spark]:
                del _active_scope_counts[spark]
                _conf_restore_stacks.pop(spark).close()


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_scratch_dir(spark))


def _write_and_read(rows: DataFrame, path: str, **options: object) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@cache
def _create_local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="chequered-")
