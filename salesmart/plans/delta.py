"""Export of what changed in the cleaned star since an earlier release.

Both releases are cleaned from the same raw tables, the earlier one from the rows that existed
then, so no copy of it has to be kept.  Lines of both are already grouped by their key after
picking current versions, and the comparison joins them there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesmart.operators.star import Star
from salesmart.schemas import PRIMARY_KEYS, STAR_TABLES
from salesmart.sources.sinks import OutputStore

SINCE = "2024-01-01 00:00:00"
CHANGES = ["added", "changed", "removed"]
#: When a raw row became known; tables without such a time are taken whole.
KNOWN_AT = {"fact_sales": "ingested_at", "dim_date": "extracted_at", "dim_product": "extracted_at", "dim_customer": "extracted_at"}


def release_before(star: Star, since: str) -> Star:
    """The star of the raw rows that were known before ``since``."""
    raw = {name: df.filter(F.col(KNOWN_AT[name]) < F.lit(since).cast("timestamp_ntz")) if name in KNOWN_AT else df
           for name, df in star.raw.items()}
    return Star(raw, star.catalog, set(star.broadcastable), large_dimensions=set(star.large_dimensions))


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``change`` and the columns of ``new``: added and changed rows whole, removed ones by their key alone."""
    old = old.select(F.col(key).alias("__old_key"), F.struct(*new.columns).alias("__old"))
    new = new.select(F.struct("*").alias("__new"), key)
    both = old.join(new, F.col("__old_key") == F.col(key), "full")
    change = (F.when(F.col("__old").isNull(), "added").when(F.col("__new").isNull(), "removed")
              .when(F.col("__old") != F.col("__new"), "changed"))
    columns = [F.coalesce(F.col(key), F.col("__old_key")).alias(key) if c == key else F.col(f"__new.{c}").alias(c)
               for c in both.select("__new.*").columns]
    return both.select(change.alias("change"), *columns).filter(F.col("change").isNotNull())


def apply_changes(old: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The new release: ``old`` without the rows named in ``changes``, and the added and changed rows."""
    kept = old.join(changes.select(key), key, "left_anti").select(*old.columns)
    return kept.unionByName(changes.filter("change != 'removed'").drop("change").select(*old.columns))


def star_delta_export(spark: SparkSession, star: Star, since: str = SINCE, root: str | None = None,
                      area: str = "star_delta") -> DataFrame:
    """Write the changes of all six tables since ``since`` and count them by table and kind.

    Each table is one dataset in a folder per kind of change.  The export becomes visible as a
    whole, and a rerun takes its place.
    """
    store = OutputStore(spark, area, root)
    store.begin("delta")
    old = release_before(star, since)
    for name in STAR_TABLES:
        changes = table_changes(old.table(name), star.table(name), PRIMARY_KEYS[name])
        store.write(name, changes, partition_by=["change"])
    store.publish({"since": since})
    counted = None
    for name in STAR_TABLES:
        rows = exported_changes(store, name, star.table(name)).groupBy("change").count().select(
            F.lit(name).alias("table_name"), "change", F.col("count").alias("row_count"))
        counted = rows if counted is None else counted.unionByName(rows)
    kinds = spark.createDataFrame([(t, c) for t in STAR_TABLES for c in CHANGES], "table_name string, change string")
    return kinds.join(F.broadcast(counted), ["table_name", "change"], "left").select(
        "table_name", "change", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))


def exported_changes(store: OutputStore, name: str, like: DataFrame) -> DataFrame:
    """The published changes of one table; ``like`` has its columns, for a table without any change."""
    schema = StructType([*like.schema.fields, StructField("change", StringType())])
    return store.spark.read.schema(schema).parquet(f"{store.published()['run_dir']}/{name}")
