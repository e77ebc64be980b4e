"""Connected components of an edge table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from loomspark.session import reliable_checkpoint


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node of its neighbourhood."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has two long columns, taken in order, without a direction.  Null ends, loops and
    repeated edges have no effect.  Returns ``node`` and ``component``; a node without an edge to
    another node has no row.  Every step is written to the shared checkpoint folder, so neither
    the plan nor the recovery work after a lost executor grows with the number of steps.
    """
    first, second = edges.columns[:2]
    current = edges.select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v"))
    current = current.where(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col("u") != F.col("v")))
    current = reliable_checkpoint(current.distinct())
    state = None
    while True:
        summary = current.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if not summary[0] or tuple(summary) == state:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = tuple(summary)
        current = reliable_checkpoint(_small_star(_large_star(current).distinct()).distinct())
