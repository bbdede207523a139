"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.operators.joins import attach
from chequered.sources.scratch import Stage


def find_component_roots(edges_df: DataFrame, materialize: Stage) -> DataFrame:
    """Map each non-root node in `edges_df` (`node`, `other`) to its component's `root`.

    The root is the component's smallest node. Each step uses a per-node minimum and a join, so
    adjacency lists are never collected.
    """
    edges_df = materialize(_canonicalize_edges(edges_df))
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df.withColumnRenamed("other", "root")


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from the larger node to the smaller, and deduplicate."""
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return edges_df.filter("node != other").select(*endpoints).distinct()


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.union(edges_df.select("other", "node"))


def _add_min_neighbour(edges_df: DataFrame) -> DataFrame:
    min_neighbour_df = edges_df.groupBy("node").agg(
        F.least("node", F.min("other")).alias("least")
    )
    return attach(edges_df, min_neighbour_df, ["node"])


def _large_star(edges_df: DataFrame) -> DataFrame:
    larger_neighbours_df = _add_min_neighbour(_symmetrize_edges(edges_df)).filter(
        "other > node"
    )
    return larger_neighbours_df.select(
        F.col("other").alias("node"), F.col("least").alias("other")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    endpoints = F.explode(F.array("node", "other")).alias("node")
    return _canonicalize_edges(
        _add_min_neighbour(edges_df).select(endpoints, F.col("least").alias("other"))
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    not_converged = ((F.count("*") > 1) & (F.min("other") < F.col("node"))).alias(
        "unsettled"
    )
    return (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(not_converged)
        .filter("unsettled")
        .count()
        == 0
    )
