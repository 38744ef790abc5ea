"""Connected components of a large graph, joined and aggregated in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.storage import saved


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hook(neighbours: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node, to the smallest of them all."""
    smallest = neighbours.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return (neighbours.join(smallest, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .where("a > b"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (a, b).

    Returns ``node`` and ``root`` for every node with an edge to another one.
    Each round links the larger neighbours of every node, then the smaller
    ones, to its smallest neighbour; components shrink to stars in a number
    of rounds that grows with the logarithm of their size.  Minima are
    aggregated before the join, so no task gathers the neighbours of a hub,
    and the driver sees only a count and a checksum per round.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "edges")
    state = _state(edges)
    while state[0]:
        both = _both_ways(edges)
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = (both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(smallest.where("low < a").select("a", F.col("low").alias("b"))).distinct())
        edges = saved(_hook(large).distinct(), "edges")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
