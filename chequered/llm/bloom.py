"""A blocked Bloom filter, built with Spark and probed in tasks. Each hash maps to one word."""

from functools import reduce
from operator import or_
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Offsets of the 6-bit hash fields that select the bits to set. The low bits select the word.
_HASH_SHIFTS = (40, 46, 52, 58)


class BloomFilter(NamedTuple):
    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str, max_bytes: int = 16 << 20) -> Self:
        """Build a filter from a column of well-mixed 64-bit hashes, collecting only its words."""
        n_words = max(min(df.count(), max_bytes // 8), 1)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
            for shift in _HASH_SHIFTS
        )
        words_df = df.groupBy(F.pmod(column, F.lit(n_words))).agg(
            F.bit_or(F.expr(mask_sql))
        )
        indices, values = words_df.toArrow().columns
        words = np.zeros(n_words, np.int64)
        words[indices.to_numpy()] = values.to_numpy()
        return cls(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        masks = reduce(or_, (1 << (hashes >> shift & 63) for shift in _HASH_SHIFTS))
        return self.words[hashes % len(self.words)] & masks == masks

    def passes(self, column: Column | str) -> Column:
        """Return a Spark predicate that applies `may_hold` to a column of hashes."""

        def may_hold(hashes: pa.Array) -> pa.Array:
            return pa.array(self.may_hold(hashes.to_numpy()))

        return F.arrow_udf(may_hold, "boolean")(column)
