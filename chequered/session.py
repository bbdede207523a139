"""Spark session setup and accessors for the library's session config."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_GROUP_ROWS_KEY = "spark.chequered.maxGroupRows"
TASK_ROWS_KEY = "spark.chequered.taskRows"
CONCURRENT_JOBS_KEY = "spark.chequered.concurrentJobs"
STORE_BUCKETS_KEY = "spark.chequered.storeBuckets"
BROADCAST_FIT_BYTES_KEY = "spark.chequered.broadcastFitBytes"

# These settings only affect performance, cleanup and UI output, never results.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("chequered").config(map=RECOMMENDED_CONF)
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(conf or {})).getOrCreate()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_conf = spark.conf.getAll
    for key, value in changes.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in changes:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


def max_group_rows(spark: SparkSession) -> int:
    """Return the per-task row limit for a single series. Larger series are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "200000"))


def task_rows(spark: SparkSession) -> int:
    """Return the target average row count for tasks that sort in memory."""
    return int(spark.conf.get(TASK_ROWS_KEY, "100000"))


def broadcast_fit_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for binned training data. Larger datasets stay distributed."""
    return int(spark.conf.get(BROADCAST_FIT_BYTES_KEY, str(32 << 20)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    inherit_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(int(spark.conf.get(CONCURRENT_JOBS_KEY, "8"))) as pool:
        futures = [pool.submit(inherit_job_properties(action)) for action in actions]
        return [future.result() for future in futures]
