"""Connected components of an undirected graph, on DataFrames.

Large-star and small-star steps alternate: each node hooks its larger
neighbours, then its smaller ones, onto the smallest node it knows. Every
component shrinks to a star around its smallest node, in a number of rounds
that grows with the logarithm of the component's size, not with the length of
its chains. Edges never multiply, minima are aggregated inside each map task,
and each round ends in a reliable checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairaudit.session import checkpoint_root


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step over ``(u, v)`` edges with u > v."""
    around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if large else edges
    smallest = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    hooked = around.join(smallest, "u")
    if large:
        moved = hooked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = hooked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            smallest.select("u", F.col("m").alias("v"))
        )
    return moved.where("u != v").distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of the edges; ``component`` is its smallest node.

    Repeated edges, both directions of an edge and self-loops are allowed;
    edges with a NULL end are ignored.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()
    )
    ends = ends.distinct().checkpoint()
    loops = ends.where("u = v").select("u", "v")
    links, state = ends.where("u != v"), None
    while True:
        links = _star(_star(links, large=True), large=False).checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    centres = links.select(F.col("v").alias("u"), "v").distinct()
    known = links.unionByName(centres)
    every = known.unionByName(loops.join(known.select("u"), "u", "left_anti"))
    return every.select(F.col("u").alias("node"), F.col("v").alias("component"))
