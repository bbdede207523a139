"""Helpers for comparing Spark results with DuckDB queries over the same input tables."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from chequered.sources.schemas import TABLES
from chequered.sources.tables import table_path
from tests.plans import assert_scalable


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.register(
                "loaded", _nan_to_null(pq.read_table(table_path(data_dir, name)))
            )
            conn.sql(f"CREATE TABLE {name} AS FROM loaded")
        return pa.table(conn.sql(sql))


def parametrize_queries(sql_by_query: dict):
    """Parametrize a test over each query and its reference SQL."""
    ids = [query.__name__ for query in sql_by_query]
    return pytest.mark.parametrize(
        ("query", "statement"), list(sql_by_query.items()), ids=ids
    )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    assert_scalable(result)
    assert_same_rows(result.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Float tolerance is 1e-9."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows

    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif not left.equals(right):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                (a, e) for a, e in pairs if a[field.name] != e[field.name]
            )
            raise AssertionError(
                f"{field.name} differs: got {actual_row}, expected {expected_row}"
            )


def _nan_to_null(table: pa.Table) -> pa.Table:
    columns = [
        (
            pc.if_else(pc.is_nan(column), None, column)
            if pa.types.is_floating(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]
