"""Connected components of links between rows, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved

PIECES = 16  # tasks that can share the edges of one node


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): root is the smallest node it is connected to.

    Roots themselves are not listed. Every pass hangs each node's neighbours on
    the smallest one of them, first the larger neighbours and then the smaller
    ones, until only stars around the roots are left; the number of passes grows
    with the logarithm of the longest chain. A node with many links is summed up
    before it is shuffled, and no pass holds a whole component in one task. Nothing
    is broadcast, so the driver's memory doesn't grow with the links.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                  .where("node != root").distinct())
    while not _only_stars(edges):
        both = edges.union(edges.select("root", "node"))
        larger = _with_lowest(both).where("root > node").select(
            F.col("root").alias("node"), F.least("low", "node").alias("root")).distinct()
        edges = saved(_with_lowest(larger).select(F.explode(F.array(
            F.struct("node", F.col("low").alias("root")),
            F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("edge"))
            .select("edge.*").where("node != root").distinct())
    return edges


def _with_lowest(edges: DataFrame) -> DataFrame:
    """``edges`` with the lowest root of their node. A node's edges are joined in ``PIECES`` parts, so no task has to take all."""
    lowest = edges.groupBy("node").agg(F.min("root").alias("low")).withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))))
    return edges.withColumn("piece", F.pmod(F.hash("root"), F.lit(PIECES))).join(lowest.hint("merge"), ["node", "piece"]).drop("piece")


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node has one root and no root hangs on another."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("node").alias("end"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")),
        F.struct(F.col("root").alias("end"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))).alias("e")).select("e.*")
    return ends.groupBy("end").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")).where(
        "hangs > 1 OR hangs = 1 AND holds = 1").isEmpty()
