"""Connected components of a link table, by alternating large-star and small-star steps.

Every step is a handful of joins and aggregations over the links, so no
component is ever gathered in one place, and the number of steps grows with the
logarithm of the longest chain rather than with its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    Nodes without a link to another node do not appear.  Links may repeat and
    point either way; links with a null end are ignored.  Each step is written
    to the checkpoint folder, so lost executors cost one step at most.
    """
    work_dir(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges = edges.distinct().checkpoint()
    before = _digest(edges)
    while before[0]:
        edges = _small_star(_large_star(edges)).checkpoint()
        after = _digest(edges)
        if after == before:
            break
        before = after
    nodes = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(edges.select("low", "low").distinct())


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or the node itself)."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.where("other > node").join(smallest, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to its smallest neighbour."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(smallest, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(smallest).distinct()
