"""Helpers for small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from chequered.llm.tables import REQUIRED_COLUMNS
from chequered.sources.tables import create_small_df, table_path

DOCUMENTS_SCHEMA = {"doc_id": "long", "text": "string"}


def documents(spark, rows):
    return create_small_df(spark, rows, DOCUMENTS_SCHEMA)


def random_text(seed, n_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def random_alpha_text(seed, n_words):
    return random_text(seed, n_words).translate(
        str.maketrans("0123456789", "aeioubdgkl")
    )


def read_sample_rows(data_dir, table, *columns):
    rows = pq.read_table(table_path(data_dir, table), columns=list(columns)).to_pylist()
    return [tuple(row.values()) for row in rows]


def run_corpus_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for name in REQUIRED_COLUMNS:
            if Path(table_path(data_dir, name)).exists():
                conn.register(name, pq.read_table(table_path(data_dir, name)))
        return pa.table(conn.sql(sql))


def with_passthrough_columns(df, *names):
    """Add a literal column for each of `names`, with the column name as its value."""
    return df.selectExpr("*", *[f"'{name}' AS `{name}`" for name in names])


def assert_passthrough_columns_preserved(result, *names):
    assert len(set(result.columns)) == len(result.columns)
    assert {tuple(row[name] for name in names) for row in result.collect()} == {names}
