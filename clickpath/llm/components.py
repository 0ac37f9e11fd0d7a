"""Connected components of a large edge table.

Alternates two steps until every component is a star around its smallest
node: *large star* links the larger neighbours of each node to the smallest
one around it, *small star* does the same for the smaller neighbours.  A node
with very many edges only contributes one minimum per round, found by a
map-side combined aggregation, and every round is stored, so the joins are
between stored tables and adaptive execution can split hot nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b`` of one sortable type).

    ``component`` is the smallest node reachable.  Self-links, repeated edges
    and an empty table are fine; nodes without an edge to another node are
    left out.
    """
    current = stored(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct(),
        "edges",
    )
    while not _all_stars(current):
        around = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = stored(
            around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")),
            "lowest",
        )
        large = stored(
            around.join(lowest, "u")
            .where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct(),
            "large-star",
        )
        lowest = stored(large.groupBy("u").agg(F.min("v").alias("m")), "lowest")
        small = (
            large.join(lowest, "u")
            .where(F.col("v") != F.col("m"))
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(lowest.withColumnRenamed("m", "v"))
        )
        current = stored(small.distinct(), "small-star")
    centres = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)


def _all_stars(edges: DataFrame) -> bool:
    """Whether every ``u`` has one edge and no ``v`` has a smaller neighbour of its own."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    degrees = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return degrees.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty()
