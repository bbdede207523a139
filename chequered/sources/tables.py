"""Parquet readers and writers for named input tables and partitioned outputs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.errors import opening, require_columns
from chequered.session import run_concurrently
from chequered.sources.schemas import TABLES, Schema, to_ddl


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, base_dir: str, name: str, extra_columns: Schema | None = None
) -> DataFrame:
    """Read an input table from `base_dir` with its declared schema plus any `extra_columns`."""
    schema = to_ddl({**TABLES[name], **(extra_columns or {})})
    path = table_path(base_dir, name)
    with opening(path):
        return nan_as_null(spark.read.schema(schema).parquet(path))


def read_validated_parquet(
    spark: SparkSession, path: str, required: Iterable[str]
) -> DataFrame:
    """Read all columns of a Parquet table.

    Raises `InputError` if the table is unreadable or lacks a required column.
    """
    with opening(path):
        df = spark.read.parquet(path)
    require_columns(df.columns, required, path)
    return nan_as_null(df)


def nan_as_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since aggregates skip nulls but propagate NaN."""
    double_columns = [name for name, dtype in rows.dtypes if dtype == "double"]
    return rows.withColumns(
        {name: F.expr(f"nanvl(`{name}`, NULL)") for name in double_columns}
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a report, without a Python worker."""
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    table = pa.table([pa.array(column) for column in columns], names=list(schema))
    return spark.createDataFrame(table, to_ddl(schema))


def read_partitions(
    spark: SparkSession, base_dir: str, paths: Sequence[str], schema: Schema
) -> DataFrame:
    """Read the given partitions under `base_dir`, or return an empty DataFrame if there are none."""
    if not paths:
        return create_small_df(spark, [], schema)
    return (
        spark.read.schema(to_ddl(schema))
        .option("basePath", base_dir)
        .parquet(*paths)
        .select(*schema)
    )


def write_tables(
    spark: SparkSession, base_dir: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write several named tables concurrently."""
    writes = [
        partial(df.write.parquet, table_path(base_dir, name))
        for name, df in tables.items()
    ]
    run_concurrently(spark, *writes)


def write_partitioned(
    rows: DataFrame, path: str, partition_by: Sequence[str], mode: str = "errorifexists"
) -> None:
    """Write partitioned Parquet, rebalancing to avoid small files and split large partitions."""
    rows.hint("rebalance", *partition_by).write.mode(mode).partitionBy(
        *partition_by
    ).parquet(path)
