"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import checkpoint_root


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to.

    Every node of an edge appears once; edges with a NULL end are ignored and
    an edge from a node to itself makes a component of one. Each round hangs
    a node's neighbours onto the smallest of them, first the larger neighbours,
    then the smaller ones, until every component is a star around its smallest
    node. The number of edges never grows, a hub's neighbours are only joined
    to one minimum, and the number of rounds follows the logarithm of the
    longest path. Every round is checkpointed, so a lost executor costs at
    most one round.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    loops = ends.where("u = v").select("u")
    links = ends.where("u > v")
    state = _summary(links)
    while state[0]:
        links = _hang_smaller(_hang_larger(links)).checkpoint()
        before, state = state, _summary(links)
        if state == before:
            break
    members = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = links.select("v").union(loops).distinct().select(
        F.col("v").alias("node"), F.col("v").alias("component"))
    return members.union(roots).groupBy("node").agg(F.min("component").alias("component"))


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
                 .first())


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    # A node without smaller neighbours is itself the smallest around it.
    near = links.select(F.col("v").alias("c"), F.col("u").alias("w")).join(
        smallest.withColumnRenamed("u", "c"), "c", "left")
    moved = near.select(F.col("w").alias("u"), F.coalesce("m", "c").alias("v"))
    return moved.distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    others = links.join(smallest, "u").where("v > m").select(
        F.col("v").alias("u"), F.col("m").alias("v"))
    return smallest.select("u", F.col("m").alias("v")).union(others).distinct()
