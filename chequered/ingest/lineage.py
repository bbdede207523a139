"""Resolve chains of team renames to the current name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequered.sources.scratch import stage


def build_team_lineage(races: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each team name in the feed with its direct alias target and fully resolved name."""
    team_counts = (
        races.filter(F.isnotnull("team_name"))
        .groupBy("team_name")
        .agg(F.count_distinct("src_ordinal").alias("n_rows"))
    )
    return team_counts.join(
        resolve_team_aliases(aliases), "team_name", "left"
    ).selectExpr(
        "team_name",
        "n_rows",
        "coalesce(mapped_once, team_name) AS mapped_once",
        "IF(mapped_once IS NULL, team_name, final_team) AS final_team",
        "IF(mapped_once IS NULL, 0, hops) AS hops",
    )


def resolve_team_aliases(aliases: DataFrame) -> DataFrame:
    """Return `mapped_once`, `final_team` and `hops` for each renamed `team_name`.

    Uses pointer doubling, so a chain of n renames takes log n iterations. If an iteration resolves
    no new names, the remaining ones lead into a cycle and get null `final_team` and `hops`.
    """
    edges = aliases.filter("team_alias != team")
    renamed_teams = edges.selectExpr("team_alias AS team", "true AS goes_on")
    paths = stage(
        edges.join(renamed_teams, "team", "left").selectExpr(
            "team_alias AS team_name",
            "team AS mapped_once",
            "team AS target",
            "1L AS hops",
            "goes_on IS NOT NULL AS goes_on",
        )
    )
    prev_n_unresolved = None
    while (n_unresolved := paths.filter("goes_on").count()) not in (
        0,
        prev_n_unresolved,
    ):
        prev_n_unresolved = n_unresolved
        paths = stage(_advance_pointers(paths))
    return paths.selectExpr(
        "team_name",
        "mapped_once",
        "IF(goes_on, NULL, target) AS final_team",
        "CAST(IF(goes_on, NULL, hops) AS INT) AS hops",
    )


def _advance_pointers(paths: DataFrame) -> DataFrame:
    successors = paths.select(
        F.col("team_name").alias("target"),
        F.struct("target", "hops", "goes_on").alias("onward"),
    )
    return paths.join(successors, "target", "left").selectExpr(
        "team_name",
        "mapped_once",
        "coalesce(onward.target, target) AS target",
        "hops + coalesce(onward.hops, 0) AS hops",
        "coalesce(onward.goes_on, false) AS goes_on",
    )
