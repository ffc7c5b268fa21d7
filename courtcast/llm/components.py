"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.storage import stored


def _smallest(links: DataFrame, name: str) -> DataFrame:
    """Per ``u`` the smallest of itself and its neighbours, stored so that the
    join that follows shuffles both sides and can split a hub's links."""
    return stored(links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), name)


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; ``component`` is the
    smallest id reachable.

    Alternates two steps until nothing changes: every id hands its larger
    neighbours to its smallest one, then its smaller neighbours. Both keep the
    graph connected and turn each component into a star around its smallest
    id. A step holds no group in memory; hubs' links are split by the join.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u > v").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_smallest(both, "hubs"), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct())
        large = stored(large, "links")
        small = large.join(_smallest(large, "hubs"), "u")
        edges = stored(small.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                                      F.struct(F.col("v").alias("u"), F.col("m").alias("v")))))
                       .select("col.*").where("u > v").distinct(), "links")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).head())
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        before = state
