"""Connected components of a graph held in a DataFrame.

Alternates two steps until only stars are left: every node hands its larger, then
its smaller neighbours to the smallest node that it knows of. The graph turns
into stars around the smallest node of each component in a number of steps
that grows with the logarithm of its size. Each step is written to the shared
folder, and no node's neighbours are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.sources.workspace import materialize


def _towards_least(pairs: DataFrame, only: str) -> DataFrame:
    """Link the neighbours of each node that ``only`` selects to the least node it knows."""
    least = pairs.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"))
    return pairs.join(least, "node").where(only).select(F.col("other").alias("node"), F.col("least").alias("other"))


def _is_stars(edges: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour and no larger ones, or larger ones only."""
    ends = edges.select("node", F.lit(1).alias("up")).unionByName(edges.select(F.col("other").alias("node"), F.lit(0).alias("up")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n")).where("up > 0 AND n > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node in ``links`` (node, other).

    Nodes are numbers; the direction of a link, repeated links and links of a
    node to itself don't matter. Nodes without any link are not listed.
    """
    down = F.struct(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    edges = materialize(links.select(down.alias("e")).select("e.*").where("node != other").distinct(), "components")
    while not _is_stars(edges):
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _towards_least(both, "other > node").distinct()
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        small = large.join(least, "node")
        small = small.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(small.select("node", F.col("least").alias("other")))
        edges = materialize(small.where("node != other").distinct(), "components")
    return edges.select("node", F.col("other").alias("component")).unionByName(edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
