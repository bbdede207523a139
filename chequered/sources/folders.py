"""Directory and marker file helpers for any Hadoop-compatible file system."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

_COMPLETE = "_COMPLETE"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves `path` to, for use by other clients."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_partition_values(spark: SparkSession, parent: str, column: str) -> list[str]:
    """List the values of the `<column>=<value>` partitions directly under `parent`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, parent)
    if not fs.exists(hadoop_path):
        return []
    children = (
        child.getPath().getName().partition("=") for child in fs.listStatus(hadoop_path)
    )
    return [value for prefix, _, value in children if prefix == column]


def list_int_partition_values(
    spark: SparkSession, parent: str, column: str
) -> list[int]:
    """Return `list_partition_values` as integers in ascending order."""
    return sorted(map(int, list_partition_values(spark, parent, column)))


def list_partition_paths(
    spark: SparkSession, parent: str, columns: Sequence[str]
) -> list[str]:
    """List partition paths such as `a=1/b=2`, relative to `parent`, with one level per column."""
    outer, *inner = columns
    paths = [
        f"{outer}={value}" for value in list_partition_values(spark, parent, outer)
    ]
    if not inner:
        return paths
    return [
        f"{a}/{b}"
        for a in paths
        for b in list_partition_paths(spark, f"{parent}/{a}", inner)
    ]


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def remove(spark: SparkSession, directory: str) -> None:
    """Delete `directory` recursively. Use only for data that the caller wrote in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.delete(hadoop_path, True)


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Write the completion marker that indicates `directory` is fully written."""
    write_marker(spark, f"{directory}/{_COMPLETE}")


def is_complete(spark: SparkSession, directory: str) -> bool:
    return exists(spark, f"{directory}/{_COMPLETE}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
