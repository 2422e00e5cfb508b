"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxpanel.session import cut_lineage


def _hang_on_least(edges: DataFrame, keep_own: bool) -> DataFrame:
    """Connect the neighbours of every node ``a`` with the least node among them and itself.

    With ``keep_own`` the node hangs on it too; otherwise only its larger neighbours do.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = edges.join(least, "a")
    if keep_own:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a != b").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is connected with, for all but these least nodes.

    ``edges`` has the long columns ``a`` and ``b``.  Each round hangs larger
    neighbours, then smaller ones, on the least neighbour, until every node hangs
    on the least of its component.  Rounds are few (about the logarithm of the
    longest path) and each is kept in the checkpoint folder.
    """
    edges = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, _fingerprint(edges)
    while now != before:
        both_ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = cut_lineage(_hang_on_least(_hang_on_least(both_ways, keep_own=False), keep_own=True))
        before, now = now, _fingerprint(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
