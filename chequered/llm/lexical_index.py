"""A document-partitioned inverted index, built map-side without a shuffle.

A *shard* is a bounded, contiguous range of one task's documents. It has one postings row per term,
plus one row with a null term that lists its documents. Row size therefore does not grow with the
corpus, even for very common terms.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.errors import opening
from chequered.llm import arrays
from chequered.llm.frames import text_or_empty

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTE_TABLE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_LOWERCASE_TABLE = bytes(range(256)).lower()

# Fixed overhead per document, so that empty documents also count towards the shard size.
_ROW_BYTES = 32
_INDEX_SCHEMA = (
    "shard long, term string, places array<int>, counts array<int>, "
    "doc_ids array<long>, lengths array<long>"
)


@dataclass(frozen=True)
class LexicalIndex:
    """The stored index shards, the number of documents with terms, and their total term count."""

    rows: DataFrame
    n_docs: int
    n_terms: int

    @classmethod
    def build(cls, docs: DataFrame, path: str, shard_bytes: int = 8 << 20) -> Self:
        """Index the full `text` of `docs` by `doc_id` and write the index to a new `path`.

        Terms are runs of ASCII alphanumeric and non-ASCII characters; only A-Z are lowercased. Null
        and empty texts have no terms and are excluded from the document count. Every row is a
        separate document, even if it is a duplicate or has a null ID. Texts longer than
        `shard_bytes` are not split. Other columns are ignored; empty input produces an empty index.
        """
        row_id = F.monotonically_increasing_id().alias("row")
        texts = docs.select(
            row_id, F.col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        texts.mapInArrow(
            partial(_build_index_shards, shard_bytes), _INDEX_SCHEMA
        ).write.parquet(path)
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        with opening(path):
            rows = spark.read.schema(_INDEX_SCHEMA).parquet(path)
        doc_lengths = rows.select(F.explode("lengths").alias("length"))
        n_docs, n_terms = doc_lengths.selectExpr(
            "count_if(length > 0)", "sum(length)"
        ).first()
        return cls(rows, n_docs, n_terms or 0)

    def postings(self) -> DataFrame:
        """Return document indices (`places`) and term frequencies (`counts`) by `shard` and `term`."""
        return self.rows.filter(F.isnotnull("term")).select(
            "shard", "term", "places", "counts"
        )

    def shards(self) -> DataFrame:
        """Return the `doc_ids` and `lengths` (in terms) of each `shard`, in document index order."""
        return self.rows.filter(F.isnotnull("lengths")).select(
            "shard", "doc_ids", "lengths"
        )


def extract_terms(text: Column) -> Column:
    """Return the distinct terms of a text, using the same tokenization as the index."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_distinct(F.array_remove(F.split(lowercased, _SEPARATOR_PATTERN), ""))


def _build_index_shards(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, remaining_bytes = [], shard_bytes
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
            )
            n_rows = min(
                np.searchsorted(cumulative_bytes, remaining_bytes) + 1, batch.num_rows
            )
            buffer.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield from _build_index_shard(pa.Table.from_batches(buffer))
                buffer, remaining_bytes = [], shard_bytes
    if buffer:
        yield from _build_index_shard(pa.Table.from_batches(buffer))


def _build_index_shard(docs: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield the index rows of one shard, using its first document's row ID as the shard ID."""
    data, bounds = arrays.pack_texts(docs["text"])
    data = arrays.translate(data, _LOWERCASE_TABLE)
    words = arrays.find_words(arrays.PackedTexts(data, bounds), _TERM_BYTE_TABLE)
    term_ids, terms = arrays.dictionary_encode_words(data, words)
    postings, counts = np.unique(
        term_ids << 32 | arrays.offsets_to_row_indices(words.bounds), return_counts=True
    )
    offsets = np.searchsorted(postings, np.arange(len(terms) + 1) << 32).astype(
        np.int32
    )

    def to_list_array(
        list_offsets: np.ndarray | list, values: np.ndarray | pa.Array
    ) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), values)

    posting_columns = {
        "term": terms.cast(pa.string()),
        "places": to_list_array(offsets, postings.astype(np.int32)),
        "counts": to_list_array(offsets, counts.astype(np.int32)),
    }
    doc_columns = {
        "doc_ids": to_list_array([0, docs.num_rows], docs["doc_id"].combine_chunks()),
        "lengths": to_list_array([0, docs.num_rows], np.diff(words.bounds)),
    }
    rows = pa.concat_tables(
        map(pa.table, (posting_columns, doc_columns)), promote_options="default"
    )
    yield from rows.add_column(
        0, "shard", pa.repeat(docs["row"][0], rows.num_rows)
    ).to_batches()
