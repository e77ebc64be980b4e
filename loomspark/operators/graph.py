"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomspark.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of ``edges`` (its first two columns).

    Nodes are joined to the smallest of their neighbours, by turns those above and those below them, until
    every component is a star.  Each turn is a grouped minimum and a join, so no neighbourhood is gathered in one place.
    """
    a, b = edges.columns[:2]
    links = reliable_checkpoint(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
                                .where("node != component").distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("_least")) \
            .select("node", F.least("node", "_least").alias("_least"))
        upper = both.join(least, "node").where("component > node").select(F.col("component").alias("node"), "_least")
        upper = reliable_checkpoint(upper.distinct())

        lowest = upper.groupBy("node").agg(F.min("_least").alias("component"))
        lower = upper.join(lowest, "node").select(F.col("_least").alias("node"), "component").where("node != component")
        links = reliable_checkpoint(lower.unionByName(lowest).distinct())
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            roots = links.select(F.col("component").alias("node"), "component").distinct()
            return links.unionByName(roots)
