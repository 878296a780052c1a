"""Intermediate tables in the shared folder, so later steps reread them instead of recomputing them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from salesmart.sources.sinks import work_root


def new_folder(spark, name: str) -> str:
    """A folder path under the shared work folder that no other run uses."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it as long as ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    The returned frame depends on the files only, so a lost executor costs a reread and
    not the work before it.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
