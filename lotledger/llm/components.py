"""Connected components of a link table, in joins and groupings that never gather a component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.sources.checkpoints import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node, as (``node``, ``component``).

    ``links`` has two long columns, ``a`` and ``b``. Every node is tied to its smallest
    neighbour, first across all its neighbours and then across the smaller ones, until
    nothing changes. Nodes without a link to another node don't occur in the result.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        close = wide.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        edges = materialize(close.union(least.select("a", "m")).distinct())
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
