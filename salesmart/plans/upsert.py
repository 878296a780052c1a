"""Merge batches of new row versions into a stored table that holds the current version per key.

The stored table is a base folder plus delta folders; a pointer names the newest
committed set and the last batch it contains.  A merge writes its folder and then
adds a pointer, so a stop at any moment leaves the last committed state intact,
and a restart resumes after the last committed batch.  The merge keeps,
per key, the version that sorts first under the ordering -- an associative and
idempotent choice, so applying a batch twice or several batches at once gives
the same table as applying them one by one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.dedupe import first_per_key
from salesmart.sources.sinks import OutputStore


class VersionedTable:
    """Current version per key, merged batch by batch with restartable commits.

    A commit writes its batch as a new delta folder, so its cost follows the batch,
    not the table; reading takes the first version per key (under ``order``)
    across the base and the deltas.  Every ``compact_every`` commits the base and
    deltas are folded into a new base, which bounds the work of a read.  Folders
    are never rewritten: each commit publishes a new manifest naming its base and
    deltas.
    """

    def __init__(self, spark: SparkSession, area: str, key: str, order: Callable[[], list[Column]],
                 root: str | None = None, compact_every: int = 8):
        self.spark = spark
        self.key = key
        self.order = order
        self.compact_every = compact_every
        self.store = OutputStore(spark, area, root)

    def state(self) -> dict | None:
        return self.store.published()

    def last_batch(self):
        state = self.state()
        return None if state is None else state.get("last_batch")

    def _read(self, base: str | None, deltas: list[str]) -> DataFrame | None:
        paths = ([base] if base else []) + list(deltas)
        if not paths:
            return None
        df = self.spark.read.parquet(*paths)
        return first_per_key(df, [self.key], self.order()) if deltas else df

    def versions(self) -> DataFrame | None:
        """Every stored version (base and deltas), before picking the current one per key."""
        state = self.state()
        if state is None:
            return None
        paths = ([state["base"]] if state.get("base") else []) + list(state.get("deltas", []))
        return self.spark.read.parquet(*paths) if paths else None

    def current(self) -> DataFrame | None:
        state = self.state()
        return None if state is None else self._read(state.get("base"), state.get("deltas", []))

    def merge(self, updates: DataFrame | list[str], last_batch, applied: dict[str, int] | None = None) -> None:
        """Merge ``updates`` and commit them as containing batches up to ``last_batch``.

        ``updates`` may also name Parquet folders that hold the rows and stay in place: these become
        deltas as they are, without writing them again.
        ``applied`` is stored with the commit: the number of rows of each batch merged so far.
        """
        state = self.state() or {}
        base, deltas = state.get("base"), list(state.get("deltas", []))
        run = self.store.begin("merge")
        stored = updates if isinstance(updates, list) else []
        if (base is None and not stored) or len(deltas) + max(len(stored), 1) >= self.compact_every:
            current = self._read(base, deltas)
            new = self.spark.read.parquet(*stored) if stored else updates
            combined = new if current is None else current.unionByName(new)
            self.store.write("base", first_per_key(combined, [self.key], self.order()))
            base, deltas = f"{run}/base", []
        elif stored:
            deltas += stored
        else:
            self.store.write("delta", first_per_key(updates, [self.key], self.order()))
            deltas.append(f"{run}/delta")
        self.store.publish({"last_batch": last_batch, "base": base, "deltas": deltas,
                            "applied": state.get("applied", {}) if applied is None else applied})


def apply_batches(table: VersionedTable, rows: DataFrame, batch_of: Column, batches_per_commit: int | None = None,
                  ) -> DataFrame:
    """Apply the batches of ``rows`` (labelled by ``batch_of``) that are new or have grown, in order.

    A commit stores how many rows of each batch it contains.  So rows that land later on a
    committed day, or are dated before it, are merged by the next run; merging the rest of
    their day again changes nothing.  The labels and counts read to the driver are one per
    calendar day.
    """
    labelled = rows.withColumn("__batch", F.coalesce(batch_of, F.lit("")))
    applied = dict((table.state() or {}).get("applied", {}))
    landed = {r["__batch"]: r["count"] for r in labelled.groupBy("__batch").count().collect()}
    labels = sorted(b for b, n in landed.items() if applied.get(b) != n)
    step = batches_per_commit or max(len(labels), 1)
    for i in range(0, len(labels), step):
        chunk = labels[i:i + step]
        batch = labelled.filter(F.col("__batch").isin(chunk)).drop("__batch")
        applied |= {b: landed[b] for b in chunk}
        table.merge(batch, max(applied), applied)
    out = table.current()
    return out if out is not None else rows.limit(0)


def _day(col: str) -> Column:
    return F.date_format(F.col(col), "yyyy-MM-dd")


def fact_sales_upsert(spark: SparkSession, raw_fact: DataFrame, root: str | None = None,
                      batches_per_commit: int | None = None, area: str = "fact_sales_current") -> DataFrame:
    """Current version of every order line after applying the landing batches (days of ``ingested_at``)."""
    table = VersionedTable(
        spark, area, "sales_key",
        lambda: [F.col("updated_at").desc_nulls_last(), F.col("ingested_at").desc_nulls_last()], root,
    )
    return apply_batches(table, raw_fact, _day("ingested_at"), batches_per_commit)


def dimension_upsert(spark: SparkSession, raw_dim: DataFrame, key: str, area: str, root: str | None = None,
                     batches_per_commit: int | None = None) -> DataFrame:
    """Current row per ``key`` after applying exports in ``extracted_at`` order; newest export wins."""
    table = VersionedTable(spark, area, key, lambda: [F.col("extracted_at").desc_nulls_last()], root)
    return apply_batches(table, raw_dim, _day("extracted_at"), batches_per_commit)
