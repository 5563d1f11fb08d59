"""Connected components of a graph held as an edge table.

Alternating *large-star* and *small-star* steps (Kiveris, Lattanzi, Mirrokni, Rastogi and
Vassilvitskii, "Connected Components in MapReduce and Beyond", SoCC 2014) turn every
component into a star around its smallest node in O(log² n) rounds, where plain min-label
propagation needs as many rounds as the component's diameter. Each step is one grouping
and one join; the edge table is written out after every round so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.session import materialize


def _both_ways(edges: DataFrame, by: list[str]) -> DataFrame:
    back = edges.select(*by, F.col("v").alias("u"), F.col("u").alias("v"))
    return edges.unionByName(back).distinct()


def _large_star(edges: DataFrame, by: list[str]) -> DataFrame:
    e = _both_ways(edges, by)
    m = e.groupBy(*by, "u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = e.where(F.col("v") > F.col("u")).join(m, [*by, "u"]).select(*by, F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame, by: list[str]) -> DataFrame:
    e = _both_ways(edges, by)
    lower = e.where(F.col("v") < F.col("u"))
    m = lower.groupBy(*by, "u").agg(F.min("v").alias("m"))
    moved = lower.join(m, [*by, "u"]).select(*by, F.col("v").alias("u"), F.col("m").alias("v"))
    anchored = m.select(*by, "u", F.col("m").alias("v"))
    return moved.unionByName(anchored).where(F.col("u") != F.col("v")).distinct()


def _unsettled(edges: DataFrame, by: list[str]) -> int:
    """How many nodes still keep the edges from being stars: two parents, or a parent's parent.

    Every edge points from ``u`` to a smaller ``v``.
    """
    ends = edges.select(*by, F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        edges.select(*by, F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    degrees = ends.groupBy(*by, "node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return degrees.where((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1))).count()


def connected_components(nodes: DataFrame, edges: DataFrame, by: list[str] | None = None, max_rounds: int = 100) -> DataFrame:
    """(by..., node, component): component is the smallest node id of the node's component.

    ``nodes`` has (by..., node) with long ids; ``edges`` has (by..., u, v), either
    direction. Nodes without edges are components of their own. Raises if the stars have
    not settled after ``max_rounds``, which O(log² n) rounds never need.
    """
    by = list(by or [])
    down = edges.select(*by, F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    current = materialize(down.where(F.col("u") != F.col("v")).distinct(), "components")
    rounds = 0
    while _unsettled(current, by):
        if rounds == max_rounds:
            raise RuntimeError(f"components have not settled after {max_rounds} rounds")
        current = materialize(_small_star(_large_star(current, by), by), "components")
        rounds += 1
    star = current.select(*by, F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.select(*by, "node").join(star, [*by, "node"], "left").select(
        *by, "node", F.coalesce("component", "node").alias("component")
    )
