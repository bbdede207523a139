"""Adding results to a table of documents without disturbing its other columns.

All operators follow one rule: a result column replaces an input column of the same name, and any
other input column passes through, whatever it is called.
"""

import uuid
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from chequered.llm.arrays import iter_text_chunks
from chequered.operators.joins import attach

SPANS_TYPE = "array<struct<start: int, end: int>>"


def make_text_udf(
    function: Callable[..., pa.Array | list], returns: str
) -> Callable[..., Column]:
    """A column function that calls `function` on Arrow arrays, a few rows at a time.

    The first argument holds the texts, and their sizes decide how many rows that is.
    """
    kind = DataType.fromDDL(returns)
    arrow_kind = to_arrow_type(kind)

    def by_piece(*columns: pa.Array) -> pa.Array:
        results = (
            function(*(column[rows] for column in columns))
            for rows in iter_text_chunks(columns[0])
        )
        return pa.concat_arrays([pa.array(result, arrow_kind) for result in results])

    # The mark stops the optimiser from calling it anew for each filter or field of the result.
    return F.arrow_udf(by_piece, kind).asNondeterministic()


def ddl_to_arrow_schema(columns: str) -> pa.Schema:
    """The Arrow form of columns in DDL. It takes a session, so tasks must be given the result."""
    return to_arrow_schema(DataType.fromDDL(columns))


def temp_column_name() -> str:
    """A name for a working column that no input has."""
    return f"_{uuid.uuid4().hex}"


def add_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Compute `struct` once for each row, and add its fields as columns."""
    name = temp_column_name()
    rows = rows.withColumn(name, struct)
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def join_lookup(rows: DataFrame, table: DataFrame, **keys: Column) -> DataFrame:
    """Add the other columns of `table`, whose `keys` equal the given expressions on `rows`."""
    names = {key: temp_column_name() for key in keys}
    found = temp_column_name()
    values = F.struct(*[name for name in table.columns if name not in keys])
    table = table.select(
        *[F.col(key).alias(names[key]) for key in keys], values.alias(found)
    )
    rows = rows.withColumns({names[key]: value for key, value in keys.items()})
    joined = attach(rows, table, list(names.values()))
    return add_struct_fields(joined, F.col(found)).drop(found, *names.values())


def bounded_sample(rows: DataFrame, by: list[str], size: int) -> DataFrame:
    """The `size` rows with the least hash of the columns `by`, the same in every run.

    Tasks drop the rows whose hash is far too high, so what is gathered does not grow with `rows`.
    """
    draw = F.xxhash64(*by)
    share = (2 * size + 50) / max(rows.count(), 1)
    return rows.where(draw / 2.0**64 + 0.5 <= share).orderBy(draw).limit(size)


def text_or_empty() -> Column:
    """The `text` column, with null as empty."""
    return F.coalesce("text", F.lit(""))


def text_digest() -> Column:
    """128 bits that stand for the `text` column."""
    return F.substring(F.unhex(F.sha2(text_or_empty(), 256)), 1, 16)


def row_digest() -> Column:
    """128 bits that stand for all columns of a document."""
    return F.unhex(
        F.md5(F.to_json(F.struct("*").withField("text", F.xxhash64("text"))))
    )


def total_span_length(spans: str) -> Column:
    """How many positions a column of disjoint `SPANS` covers."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, s: total + s.end - s.start
    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as sorted spans that neither overlap nor touch."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def split_around_spans(text: str | bytes, spans: Iterable[tuple[int, int]]) -> list:
    """The parts of `text` before, between and after sorted, disjoint spans."""
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return [text[start:end] for start, end in zip(edges[::2], edges[1::2], strict=True)]


def spans_to_pylist(spans: pa.Array) -> list[list[tuple[int, int]]]:
    """A column of `SPANS` as Python pairs. A null has none."""
    return [
        [(span["start"], span["end"]) for span in row or ()]
        for row in spans.to_pylist()
    ]
