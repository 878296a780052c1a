"""Mixing sources to target weights by balanced sampling with the cube method.

Every document gets the expected number of copies that its source's target asks for.  The
whole part of that number is taken as it is; the fraction is decided by the cube method:
the fractions of a block of documents move together through the null space of two
constraints -- their number and their total size -- until each has become 0 or 1.  What a
block cannot settle goes on to the next pass, where far fewer blocks remain.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

#: No source's target and no document goes beyond this many times its own size.
MAX_REPEATS = 3
#: Documents whose fractions are balanced together; bounds the rows of a task's group.
BLOCK_ROWS = 5000
WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Number of words, split at spaces and 0x09-0x0D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in code point order, null last, get the weights in turn, repeating.  They share
    the total of all sizes by weight; a source whose share exceeds ``max_repeats`` times its
    size stays at that limit, and the others share the rest by weight.  Filling up sources
    in the order of limit per weight finds the final share in one pass over the sources.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    place = (F.row_number().over(by_name) - 1) % len(weights)
    return (
        totals
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1).cast("double"))
        .withColumn("limit", (F.col("source_size") * max_repeats).cast("double"))
        .withColumn("limit_before", F.coalesce(
            F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(everything) - F.col("limit_before")) / F.col("weight_left"))
        # The first source that its share does not fill sets the level for all after it.
        .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(
            F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source"), F.col("level").alias("level"))
        )).over(everything)["level"])
        .select("source", "source_size",
                F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))
    )


def settle(chance: np.ndarray, size: np.ndarray, draws: np.ndarray, land: bool) -> np.ndarray:
    """Move the chances of one block to 0 or 1, keeping their sum and their size-weighted sum.

    Three open documents at a time always have a direction that changes neither sum.  At most
    two stay open; with ``land`` the whole block is
    decided, as near to its total size as single documents allow.
    """
    out, size, trio = chance.tolist(), size.tolist(), []
    for new, draw in enumerate(draws.tolist()):
        trio.append(new)
        if len(trio) < 3:
            continue
        a, b, c = trio
        move = (size[c] - size[b], size[a] - size[c], size[b] - size[a])
        if not any(move):
            move = (1, -1, 0)
        up = min((1 - out[i]) / m if m > 0 else out[i] / -m for i, m in zip(trio, move) if m)
        down = min(out[i] / m if m > 0 else (1 - out[i]) / -m for i, m in zip(trio, move) if m)
        step = up if draw * (up + down) < down else -down
        for i, m in zip(trio, move):
            moved = out[i] + step * m
            out[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        trio = [i for i in trio if 0 < out[i] < 1]
    taken = np.array(out)
    return _land(taken, chance, np.array(size, float)) if land else taken


def _land(taken: np.ndarray, chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round what is open, then swap single documents in or out while that brings the total size nearer."""
    taken = np.floor(taken + 0.5)
    excess = float((taken - chance) @ size)
    while True:
        missed = np.where(taken == (excess > 0), np.abs(abs(excess) - size), np.inf)
        best = int(np.argmin(missed))
        if missed[best] >= abs(excess):
            return taken
        taken[best] = 1 - taken[best]
        excess += size[best] if taken[best] else -size[best]


def _settle_block(seed: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        # Large documents first: they have the whole block to settle against, so what stays open is small.
        rows = rows.sort_values(["size", "order"], ascending=False, kind="stable")
        draws = np.random.default_rng([seed, int(rows["order"].iloc[0]) & 0xFFFFFFFF]).random(len(rows))
        chance = settle(rows["chance"].to_numpy(), rows["size"].to_numpy(), draws, rows["blocks"].iloc[0] == 1)
        return rows.assign(chance=chance).drop(columns="block")

    return run


def balanced_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                    block_rows: int = BLOCK_ROWS, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id, source, size``; the result has these and ``source_size``,
    ``target`` and ``copies`` (0 to ``max_repeats``).  Documents without words are not taken,
    and a source without any has target 0.  Blocks are dealt by a hash of the id, so a source
    with most of the rows spreads over many tasks, and a rerun gives the same mix.
    """
    docs = stored(docs.select("doc_id", "source", "size"), "mixing-sizes")
    per_source = docs.groupBy("source").agg(F.count("*").alias("source_docs")).withColumnRenamed("source", "name")
    targets = (source_targets(docs, weights, max_repeats)
               .join(per_source, F.col("source").eqNullSafe(F.col("name"))).drop("source"))
    ratio = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = (
        docs.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name")
        .withColumn("copies", F.floor(ratio)).withColumn("chance", ratio - F.col("copies"))
        .withColumn("order", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("blocks", F.ceil(F.col("source_docs") / block_rows)).drop("source_docs")
    )
    is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
    parts, blocks = [rows.filter(~is_open)], docs.count() // block_rows + 1
    while blocks:
        settled = stored(
            rows.filter(is_open).withColumn("block", F.pmod(F.xxhash64("order"), "blocks"))
            .groupBy("source", "block").applyInPandas(_settle_block(seed), rows.schema), "mixing-pass")
        parts.append(settled.filter(~is_open))
        # Each block leaves two documents at most, so few blocks are enough for them.
        rows = settled.withColumn("blocks", F.ceil(2 * F.col("blocks") / block_rows))
        blocks = 0 if blocks == 1 else 2 * blocks // block_rows + 1
    done = parts[0]
    for part in parts[1:]:
        done = done.unionByName(part)
    return done.select("doc_id", "source", "size", "source_size", "target",
                       (F.col("copies") + F.col("chance").cast("long")).alias("copies"))
