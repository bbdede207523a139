"""Byte-level substring deduplication using incrementally built suffix arrays."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.llm.frames import (
    add_struct_fields,
    split_around_spans,
    spans_to_pylist,
    make_text_udf,
    text_or_empty,
)
from chequered.llm.passages import join_removed_spans
from chequered.llm.suffix_index import SuffixIndex
from chequered.sources.scratch import temporary_folder


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    shard_bytes: int = 2 << 20,
    batch_size: int = 1 << 16,
    batches: int = 2,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that has an earlier occurrence.

    An earlier occurrence starts in a document with a smaller id, or at a lower offset in the same
    document (overlaps included). Matches never cross document boundaries and are detected on the
    original input. Documents are added to a temporary `SuffixIndex` in up to `batches` id ranges to
    reduce peak scratch space; sharding and batching do not affect the result. Returns every row of
    `docs` (`doc_id`, `text`) with its other columns, and with these added or replaced:

    - `n_bytes`: the byte length of the original text;
    - `removed_spans`: the maximal removed spans, as end-exclusive byte offsets;
    - `kept_bytes`: the remaining bytes, as binary because a span may split a character.

    Null text is treated as empty, and texts are never truncated. Duplicate rows count as one
    document and get identical results; different texts with the same id are ordered by hash. Null
    ids sort last. Empty input produces empty output.
    """
    spark = docs.sparkSession
    with temporary_folder(spark) as folder:
        index = SuffixIndex(
            spark, folder, min_bytes, shard_bytes, batch_size, lasting=False
        )
        spans = [index.add(batch) for batch in _split_by_id_range(docs, batches)]
    return _apply_span_removal(docs, reduce(DataFrame.union, spans))


def remove_indexed_bytes(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Append `docs` to a persistent index and deduplicate them as in `remove_repeated_bytes`.

    Everything already indexed counts as earlier regardless of id, so a document that is added a
    second time is treated as one long duplicate.
    """
    return _apply_span_removal(docs, index.add(docs))


def _split_by_id_range(docs: DataFrame, batches: int) -> list[DataFrame]:
    """Split `docs` into consecutive id ranges with roughly equal row counts."""
    doc_id = F.col("doc_id").cast("long")
    quantiles = [(n + 1) / batches for n in range(batches)]
    upper_bounds = (
        docs.agg(F.percentile_approx(doc_id, quantiles, 1000)).first()[0] or []
    )
    splits, remaining = [], docs
    for upper_bound in sorted(set(upper_bounds[:-1])):
        splits.append(remaining.filter(doc_id <= upper_bound))
        remaining = docs.filter((doc_id > upper_bound) | doc_id.isNull())
    return [*splits, remaining]


def _apply_span_removal(docs: DataFrame, spans: DataFrame) -> DataFrame:
    remove_udf = make_text_udf(_remove_byte_spans, "n_bytes long, kept_bytes binary")
    return add_struct_fields(
        join_removed_spans(docs, spans),
        remove_udf(text_or_empty().cast("binary"), "removed_spans"),
    )


def _remove_byte_spans(texts: pa.Array, removed: pa.Array) -> list[tuple[int, bytes]]:
    rows = zip(texts.to_pylist(), spans_to_pylist(removed), strict=True)
    return [
        (len(text), b"".join(split_around_spans(text, spans))) for text, spans in rows
    ]
