"""Label preparation for the document classifiers."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chequered.llm.bloom import BloomFilter


@dataclass(frozen=True)
class HoldoutSplit:
    """Selects documents where the CRC-32 of the doc_id string, modulo `folds`, is `remainder`."""

    folds: int
    remainder: int

    def contains(self) -> Column:
        checksum = F.crc32(F.col("doc_id").cast("string"))
        return (checksum % self.folds).eqNullSafe(self.remainder)


def clean_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `label` (0 or 1) per `doc_id`, dropping nulls and IDs with conflicting labels."""
    label = F.col(label_col).cast("int")
    return (
        labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def prefilter_labelled_docs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter `docs` to those whose `doc_id` may be in `labels`.

    Uses a Bloom filter to avoid shuffling `docs`, so the result can include false positives.
    """
    id_hash = F.xxhash64(F.col("doc_id").cast("string"))
    bloom_filter = BloomFilter.of(labels.select(id_hash.alias("id")), "id")

    def might_contain(hashes: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.may_hold(hashes.to_numpy()))

    return docs.filter(F.arrow_udf(might_contain, "boolean")(id_hash))
