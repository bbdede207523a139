"""Exact top-k search by inner product, with a ball tree for each shard of the vectors."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from chequered.llm import arrays
from chequered.llm.ball_tree import OVERFLOW_ID, BallNode, TopKSearch, lowest
from chequered.operators.ranking import top_rows
from chequered.sources.scratch import stage, workspace
from chequered.sources.tables import create_small_df

_WAVE_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class TileConfig:
    """Tile sizes: each task searches about `shard_rows` vectors for about `block_rows` queries."""

    shard_rows: int = 50_000
    block_rows: int = 10_000
    leaf_size: int = 128


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_self: bool = True,
    tile_config: TileConfig = TileConfig(),
) -> DataFrame:
    """Return the top `k` vectors per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs have `vec_id` and `embedding`. Scores are exact longs if both hold integers, and
    doubles otherwise. Ties go to the smaller id. Shards are searched in waves of increasing size;
    after each wave, a query's kth score becomes the initial pruning threshold for later shards.
    Duplicate vectors are dropped before sharding unless they could win a tie.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate rows count once, and different queries with the same id share
    one ranking. A query with fewer than `k` candidates returns them all. Other columns are ignored,
    and the result is empty if either input is. Integer products of any size are compared exactly;
    `OverflowError` is raised only if a score that would be returned does not fit in a long.
    """
    spark = vectors.sparkSession
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    match_schema = {"query_id": "long", "vec_id": "long", "score": numeric_type}
    leaf_size = tile_config.leaf_size

    with workspace(spark) as materialise:
        queries = materialise(
            _select_valid_vectors(queries, numeric_type).withColumnRenamed(
                "vec_id", "query_id"
            )
        )
        vectors = materialise(
            _limit_duplicate_vectors(_select_valid_vectors(vectors, numeric_type), k)
        )
        n_blocks = max(math.ceil(queries.count() / tile_config.block_rows), 1)
        n_shards = math.ceil(vectors.count() / tile_config.shard_rows)
        n_shards = max(
            n_shards, math.ceil(spark.sparkContext.defaultParallelism / n_blocks)
        )
        queries = queries.withColumn("block", F.pmod(F.hash("*"), F.lit(n_blocks)))
        vectors = vectors.withColumn("shard", F.pmod(F.hash("*"), F.lit(n_shards)))

        top_matches = create_small_df(spark, [], match_schema | {"rank": "int"})
        for start, end in _plan_shard_waves(n_shards):
            thresholds = top_matches.filter(F.col("rank") == k).select(
                "query_id", F.col("score").alias("floor")
            )
            wave_queries = queries.join(thresholds, "query_id", "left")
            wave_queries = wave_queries.withColumn("shard", _explode_range(start, end))
            wave_vectors = vectors.filter(F.col("shard").between(start, end - 1))
            candidates = (
                wave_queries.groupBy("shard", "block")
                .cogroup(
                    wave_vectors.withColumn(
                        "block", _explode_range(0, n_blocks)
                    ).groupBy("shard", "block")
                )
                .applyInArrow(
                    lambda block, shard: _search_tile(
                        block, shard, k, exclude_self, leaf_size
                    ),
                    top_matches.select(*match_schema).schema,
                )
            )
            candidates = candidates.union(top_matches.select(*match_schema))
            top_matches = materialise(
                top_rows(
                    candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
                )
            )
        if (
            numeric_type == "long"
            and not top_matches.filter(F.abs("score") == OVERFLOW_ID).isEmpty()
        ):
            raise OverflowError(
                "one of the highest inner products does not fit 64 bits"
            )
        return stage(top_matches.select("query_id", "rank", "vec_id", "score"))


def is_finite(embedding_col: str) -> Column:
    """Return true for a vector with no null, NaN or infinite components, else null or false."""
    return F.forall(embedding_col, lambda x: F.abs(x.cast("double")) < float("inf"))


def _select_valid_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    df = df.filter(F.col("vec_id").isNotNull() & is_finite("embedding"))
    columns = F.col("vec_id").cast("long"), F.col("embedding").cast(
        f"array<{numeric_type}>"
    )
    return df.select(*columns).distinct()


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the `k` smallest ids per distinct vector, plus one in case a self-match is excluded.

    The other duplicates lose the tie-break for every query, but ball tree bounds cannot prune them.
    """
    return top_rows(vectors, ["embedding"], ["vec_id"], k + 1, "copy").drop("copy")


def _plan_shard_waves(n_shards: int) -> list[tuple[int, int]]:
    ends = [n_shards]
    while ends[0] > 1:
        ends.insert(0, math.ceil(ends[0] / _WAVE_GROWTH_FACTOR))
    return list(pairwise([0, *ends]))


def _explode_range(start: int, end: int) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(end - 1)))


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool, leaf_size: int
) -> pa.Table:
    queries, vectors = _to_padded_matrices(block["embedding"], shard["embedding"])
    thresholds = block["floor"].fill_null(lowest(queries.dtype)).to_numpy()
    search = TopKSearch(block["query_id"].to_numpy(), queries, thresholds, k)
    if len(queries) and len(vectors):
        search.run(
            BallNode(shard["vec_id"].to_numpy(), vectors, leaf_size), exclude_self
        )
    return pa.table(list(search.matches()), ["query_id", "vec_id", "score"])


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    flattened = [arrays.flatten_list_array(column) for column in columns]
    width = max(np.diff(offsets).max(initial=1) for _, offsets in flattened)
    matrices = [
        np.zeros((len(offsets) - 1, width), values.dtype)
        for values, offsets in flattened
    ]
    for matrix, (values, offsets) in zip(matrices, flattened, strict=True):
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrices
