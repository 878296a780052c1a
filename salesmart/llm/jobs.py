"""Runnable corpus jobs: each reads the tables of a folder and returns its result.

Every function takes ``(spark, source)``, where ``source`` holds ``documents``, ``pages``,
``labels`` and ``embeddings`` as ``<name>.parquet``.  The tokenizer is the file that
``TOKENIZER_DIR`` has under the name ``TOKENIZER``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import bpe, collocations, divergence, jaccard_join, main_text, mixing, neighbours, toxicity, url_filter, warc
from salesmart.llm.digest_index import DigestIndex
from salesmart.llm.storage import new_folder
from salesmart.llm.token_counts import token_count

TOKENIZER = "byte_bpe_50k.json"
#: Texts of more tokens do not fit the context they are prepared for.
MOST_TOKENS = 512
NEIGHBOURS = 20
#: One in so many vectors, by id, is searched for.
QUERY_STEP = 20
HELD_OUT_FOLDS = 5
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _read(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    rules = spark.range(1).select(F.explode(F.create_map(*(F.lit(x) for rule in URL_RULES.items() for x in rule)))
                                  .alias("key", "verdict"))
    return url_filter.judge_urls(_read(spark, source, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Which document stays for each text when all documents enter a new digest index."""
    found = DigestIndex(spark, new_folder(spark, "digest-index")).add(_read(spark, source, "documents"))
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def page_archives(spark: SparkSession, source: str) -> DataFrame:
    """Archive all pages as WARC files and list the records read back from them."""
    return warc.archive_pages(_read(spark, source, "pages"), new_folder(spark, "archives"))


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector among all others."""
    return neighbours.nearest(_read(spark, source, "embeddings"), F.col("vec_id") % QUERY_STEP == 0, NEIGHBOURS)


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return jaccard_join.similar_documents(_read(spark, source, "documents"))


def token_lengths(spark: SparkSession, source: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for the context."""
    docs = _read(spark, source, "documents").select("doc_id", "text")
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       token_count(tokenizer_path()).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of every document by models that never saw the labels of the held-out fold."""
    docs = _read(spark, source, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(HELD_OUT_FOLDS)) == 0
    models = toxicity.fit(docs, _read(spark, source, "labels").filter(~held_out))
    scored = toxicity.with_score(docs.select("doc_id", "text", held_out.alias("held_out")), models).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip(_read(spark, source, "documents"), tokenizer_path())


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """How many words of each document go into a mix with the default weights of its sources."""
    docs = _read(spark, source, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.balanced_copies(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def source_differences(spark: SparkSession, source: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that mark each."""
    return divergence.source_divergence(_read(spark, source, "documents"))


def common_phrases(spark: SparkSession, source: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations.collocations(_read(spark, source, "documents"))


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = main_text.with_main_text(_read(spark, source, "pages").select("page_id", "url", "html"), name="text").drop("html")
    return pages.withColumn("n_chars", F.length("text").cast("long"))
