"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored


def _to_least(edges: DataFrame, key: str, other: str) -> DataFrame:
    """``edges`` with the least ``other`` of each ``key`` as ``least``.  Both sides of the join are read
    from files, so Spark can split a node that has very many edges."""
    least = stored(edges.groupBy(key).agg(F.min(other).alias("least")), "components-least")
    return edges.join(least, key)


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``edges`` (``a, b``); ``component`` is its least node.

    Each round links all greater neighbours of a node to the least one, then does the same for
    its lesser neighbours; this roughly squares the distance that a label travels and never has
    more edges than before.  Done when a round changes nothing and every tree is a star.
    """
    edges = stored(edges.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                   "components-edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = stored(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "components-both")
        upper = _to_least(both, "a", "b").filter("b > a").select(F.least("least", "a").alias("a"), "b").distinct()
        lower = _to_least(stored(upper, "components-upper"), "b", "a")
        edges = stored(lower.select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b"))
                       .filter("a != b").distinct(), "components-edges")
    return edges.select(F.col("b").alias("id"), F.col("a").alias("component")).unionByName(
        edges.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct())
