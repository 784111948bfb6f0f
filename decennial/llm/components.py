"""Connected components of a graph given as a table of links.

Two steps alternate until nothing changes: every node links all its neighbours
to the smallest of them, then only its smaller neighbours.  Links turn
into stars around each component's smallest node within a few rounds, for long
chains too.  Only sums and minima are kept per node, never its list of
neighbours, and each round starts from files in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decennial.llm.common import stored


def _towards_smallest(links: DataFrame, name: str) -> DataFrame:
    """Link every neighbour of a node, and the node, to the smallest of them."""
    smallest = stored(links.groupBy("node").agg(F.min("to").alias("low"))
                      .withColumn("low", F.least("node", "low")), f"{name}-smallest")
    moved = links.join(smallest, "node").select(F.col("to").alias("node"), F.col("low").alias("to"))
    return moved.union(smallest.select("node", F.col("low").alias("to"))).where("node > to").distinct()


def component_of(pairs: DataFrame, name: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a
    link in ``pairs``, a table of two columns without nulls."""
    a, b = pairs.columns
    low, high = F.least(a, b), F.greatest(a, b)
    links = stored(pairs.select(high.alias("node"), low.alias("to")).where("node > to").distinct(), name)
    before = None
    while True:
        both = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        spread = stored(_towards_smallest(both, name), name)
        links = stored(_towards_smallest(spread, name), name)
        # Sums as decimals: they cannot overflow, and any change of a star lowers them.
        now = links.agg(F.count("*"), F.sum(F.col("to").cast("decimal(20,0)")),
                        F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select("node", F.col("to").alias("component")).union(
                links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
        before = now
