"""Exact deduplication against a persistent index of text digests.

The index is a table of the digests of all texts kept so far, bucketed and sorted by digest.
A new batch is reduced to one row per text, sort-merge anti-joined with the index -- whose
side needs neither shuffle nor sort -- and what is left is appended.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from salesmart.llm.storage import stored

DIGEST_COLUMNS = "digest binary, keep_id bigint"


@F.pandas_udf(BinaryType())
def text_digest(text: pd.Series) -> pd.Series:
    """SHA-256 of each text in UTF-8 after lower-casing A-Z only; null counts as empty."""
    return text.map(lambda x: hashlib.sha256((x or "").encode("utf-8").lower()).digest())


class DigestIndex:
    """Digests of the texts kept so far, in ``folder``.

    The folder outlives the session: opening it again continues the index.  ``buckets``
    must stay the same for one folder; take it so that a bucket of the final index sorts in
    memory (about 100 million texts each).
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.table = "digest_index_" + hashlib.sha1(folder.encode("utf-8")).hexdigest()[:16]
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({DIGEST_COLUMNS}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Deduplicate a batch with columns ``doc_id, text`` and append its new texts.

        Returns one row per document: ``doc_id, digest, keep_id, group_size``.  ``keep_id`` is
        the document that stays for this text: the one in the index if it was there before,
        else the largest ``doc_id`` of the batch.  ``group_size`` counts the equal texts of
        the batch.  Running a batch again changes nothing in the index.
        """
        digests = stored(docs.select("doc_id", text_digest("text").alias("digest")), "digests")
        groups = digests.groupBy("digest").agg(F.max("doc_id").alias("newest_id"), F.count("*").alias("group_size"))
        groups = stored(groups, "digest-groups")
        known = self.read()
        fresh = groups.hint("merge").join(known, "digest", "left_anti")
        (fresh.select("digest", F.col("newest_id").alias("keep_id"))
         .repartition(self.buckets, "digest")
         .write.mode("append").format("parquet").bucketBy(self.buckets, "digest").sortBy("digest")
         .saveAsTable(self.table))
        self.spark.catalog.refreshTable(self.table)
        kept = groups.join(self.read(), "digest").select("digest", "keep_id", "group_size")
        # One text may be most of the rows: both sides come from files, so Spark splits such a join.
        return digests.join(stored(kept, "digest-kept"), "digest").select("doc_id", "digest", "keep_id", "group_size")
