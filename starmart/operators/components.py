"""Connected components of a graph of links, by alternating star contractions.

Each round joins every vertex to the smallest one it knows; the number of
rounds grows with the logarithm of the longest chain.  Links never leave the
cluster.  A vertex with very many links is only ever grouped with combined
aggregations, and its smallest neighbour is broadcast to its links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starmart.operators.hot_keys import join_groups
from starmart.session import checkpoint_root

LINK_BYTES = 16


def connected_components(links: DataFrame) -> DataFrame:
    """``vertex`` and ``root`` (the smallest vertex reachable) for every vertex of the
    ``links`` (``a``, ``b``, integers) that is not a root itself."""
    checkpoint_root(links.sparkSession)

    def tied(df: DataFrame) -> DataFrame:
        return df.where(F.col("vertex") != F.col("root")).distinct()

    def smallest(df: DataFrame) -> DataFrame:
        return df.groupBy("vertex").agg(F.min("root").alias("least"), F.count(F.lit(1)).alias("n"))

    now = tied(links.select(F.greatest("a", "b").alias("vertex"), F.least("a", "b").alias("root"))).checkpoint()
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("vertex", "root").cast("decimal(38,0)")).alias("h")).first()
        if state == before:
            return now
        before = state
        # Larger neighbours of each vertex move to its smallest neighbour, ...
        both = now.unionByName(now.select(F.col("root").alias("vertex"), F.col("vertex").alias("root")))
        hubs = smallest(both).select("vertex", F.least("vertex", "least").alias("least"), "n")
        found = join_groups(both, hubs, "vertex", 2 * state.n, width=LINK_BYTES)
        large = tied(found.where(F.col("root") > F.col("vertex")).select(F.col("root").alias("vertex"), F.col("least").alias("root")))
        # ... then smaller ones do.
        hubs = smallest(large)
        small = join_groups(large, hubs, "vertex", state.n, width=LINK_BYTES).select(F.col("root").alias("vertex"), F.col("least").alias("root"))
        now = tied(small.unionByName(hubs.select("vertex", F.col("least").alias("root")))).checkpoint()
