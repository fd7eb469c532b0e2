"""Connected components of a large undirected graph of integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    ends = F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v")))
    return edges.select(F.inline(ends))


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the larger (or the smaller) neighbours of every node to the smallest of its neighbourhood."""
    both = _both_ways(edges)
    if not larger:
        both = both.where("v < u")
    lowest = materialize(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "lowest")
    out = both.where("v > u") if larger else both
    moved = out.join(lowest, "u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    if not larger:
        moved = moved.unionByName(lowest.select(F.col("m").alias("a"), F.col("u").alias("b")))
    return moved.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every end of an edge (``a``, ``b``); the component is its smallest id.

    Alternates the large-star and small-star steps of Kiveris et al. (2014)
    until every component is a star around its smallest id. Each round is
    written to the shared checkpoint folder.
    """
    now = edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    now = materialize(now, "edges")
    while not _are_stars(now):
        now = materialize(_star(_star(now, True), False).distinct(), "edges")
    return now.select(F.col("b").alias("id"), F.col("a").alias("component")).unionByName(
        now.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
    )


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node is the larger end of one edge at most, and then of no other edge."""
    ends = edges.select(F.inline(F.array(F.struct(F.col("a").alias("u"), F.lit(0).alias("n")), F.struct(F.col("b").alias("u"), F.lit(1).alias("n")))))
    seen = ends.groupBy("u").agg(F.sum("n").alias("larger"), F.count(F.lit(1)).alias("all"))
    return seen.where("larger > 0 and all > 1").isEmpty()
