"""Keep one version per key.

``row_number() == 1`` over a key window lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so each map task already keeps only its
best row per key and repeated versions never cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first row in ``order``.

    ``order`` must make the choice deterministic up to exact copies.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def latest_line_version(raw_fact: DataFrame) -> DataFrame:
    """Current version of each order line: latest ``updated_at`` (null oldest), then latest ``ingested_at``."""
    return first_per_key(
        raw_fact,
        ["sales_key"],
        [F.col("updated_at").desc_nulls_last(), F.col("ingested_at").desc_nulls_last()],
    )


def latest_export(df: DataFrame, key: str) -> DataFrame:
    """Row of the latest export (``extracted_at``) per ``key``."""
    return first_per_key(df, [key], [F.col("extracted_at").desc_nulls_last()])


def earliest_export(df: DataFrame, key: str) -> DataFrame:
    """Row of the earliest export (``extracted_at``) per ``key``."""
    return first_per_key(df, [key], [F.col("extracted_at").asc_nulls_last()])
