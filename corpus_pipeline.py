"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, source)``: the documents that the stage before kept, and the
folder of the raw tables.  All but the last return the columns of ``docs``.  ``doc_id`` should be
unique; rows that share one are judged alike and stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import bpe, jaccard_join, mixing, toxicity
from salesmart.llm.digest_index import DigestIndex
from salesmart.llm.jobs import tokenizer_path
from salesmart.llm.storage import free_name, new_folder, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that score below 0.5 by models of all labelled texts; empty texts stay."""
    models = toxicity.fit(docs, spark.read.parquet(f"{source}/labels.parquet"))
    score = free_name(docs, "toxicity")
    return toxicity.with_score(docs, models, name=score).filter(F.col(score) < 0.5).drop(score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Of documents with equal texts, apart from the case of A-Z, the one with the largest id."""
    found = DigestIndex(spark, new_folder(spark, "digest-index")).add(docs)
    return docs.join(found.filter("doc_id != keep_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id; texts without words stay."""
    found = jaccard_join.similar_documents(docs)
    return docs.join(found.filter("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The documents as often as the mix of their sources takes them, from never to three times."""
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    copies = mixing.balanced_copies(sizes).filter("copies > 0").groupBy("doc_id").agg(F.max("copies").cast("int").alias("n"))
    copies = copies.select("doc_id", F.explode(F.array_repeat(F.lit(0), F.col("n"))).alias("_copy")).select("doc_id")
    return docs.join(copies, "doc_id").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """``doc_id, token_ids`` of every document."""
    return bpe.encode(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("source_mix", mix_sources),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages on ``documents``, each written to the shared folder and read again by the next."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source), f"corpus-{name}")
    return docs
