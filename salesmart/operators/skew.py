"""Joins on a key that a few very large accounts or products dominate.

One customer may own a tenth of all lines.  A plain join on the customer puts them all into
one task.  Adaptive execution splits such a task only when both sides arrive straight from a
shuffle, which a table of versions built with a window over the same key does not.  So lines
of heavy keys are dealt over several parts here, and the few lookup rows of those keys are
copied into each part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lines of one key that a task should join at most.
PART_ROWS = 2_000_000


def heavy_keys(rows: DataFrame, key: str, part_rows: int = PART_ROWS) -> DataFrame:
    """``key, parts`` of every key with more than ``part_rows`` rows.

    Reads the key column alone.  There are at most ``rows / part_rows`` such keys, a few
    hundred thousand even for a trillion rows, so the result can be broadcast.
    """
    counts = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("__n")).filter(F.col("__n") > part_rows)
    return counts.select(key, F.ceil(F.col("__n") / part_rows).cast("int").alias("__parts"))


def join_in_parts(lines: DataFrame, lookup: DataFrame, key: str, heavy: DataFrame, spread: str,
                  condition: Column | None = None) -> DataFrame:
    """``lines`` left-joined to ``lookup`` on ``key``, heavy keys in several parts.

    ``spread`` is a column of ``lines`` with many values per key; its hash picks the part.
    ``condition`` may narrow the match further, by the column names of both sides.
    """
    heavy = F.broadcast(heavy)
    parts = F.coalesce(F.col("__parts"), F.lit(1))
    left = lines.join(heavy, key, "left").withColumn("__part", F.pmod(F.xxhash64(spread), parts).cast("int")).drop("__parts")
    right = lookup.join(heavy, key, "left").withColumn("__part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("__parts")
    right = right.withColumnsRenamed({key: "__lookup_key", "__part": "__lookup_part"})
    on = (F.col(key) == F.col("__lookup_key")) & (F.col("__part") == F.col("__lookup_part"))
    return left.join(right, on if condition is None else on & condition, "left").drop("__part", "__lookup_key", "__lookup_part")
