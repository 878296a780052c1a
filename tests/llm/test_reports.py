"""Source divergence, phrase collocations and main texts, on small made-up rows and the shipped tables."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesmart.llm import collocations, divergence, main_text
from salesmart.llm.corpus_sql import COLLOCATIONS_SQL, SOURCE_DIVERGENCE_SQL
from tests.conftest import data_dir
from tests.oracle import compare

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"
WORDS = ["new", "York", "city", "of", "the", "a,b", "naïve", "ÄÖ", "中文", "it's", "x" * 50, "end.", "1st", "New\tyork", "\n"]


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Random texts with frequent phrases, a hot source, odd rows and extra columns whose names clash."""
    rng = random.Random(9)
    rows = []
    for i in range(600):
        text = " ".join(rng.choice(["new york city", "state of the art", *WORDS]) for _ in range(rng.choice([0, 1, 3, 30])))
        rows.append((i, text, rng.choice(["en", "en", "de", None, ""]), rng.choice(["hot", "hot", "s1", "s2", None]), "clash", 1))
    rows += rows[:20] + [(900, None, "en", "empty", None, None), (901, "", "xx", "only", None, None), (902, "one two", "xx", "b", None, None),
                         (903, "word " * 20_000, "en", "hot", None, None), (904, "ab" * 100_000, "de", "s1", None, None)]
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(rows, SCHEMA).coalesce(3).write.parquet(f"{folder}/parts")
    df = spark.read.parquet(f"{folder}/parts")
    df.toPandas().to_parquet(f"{folder}/documents.parquet")
    return df, str(folder)


@pytest.mark.parametrize(("report", "sql"), [(divergence.source_divergence, SOURCE_DIVERGENCE_SQL), (collocations.collocations, COLLOCATIONS_SQL)])
def test_reports_equal_their_sql_restatement(spark, made_up, report, sql):
    df, folder = made_up
    assert not compare(report(df), sql, folder, exact=True)
    odd = os.path.join(data_dir(), "odd")
    assert not compare(report(spark.read.parquet(f"{odd}/documents.parquet")), sql, odd, exact=True)
    assert report(df.limit(0)).count() == 0


def test_crowded_counters_and_more_shards_change_no_phrase(made_up, monkeypatch):
    df, _ = made_up
    expected = sorted(map(tuple, collocations.phrase_counts(df.na.fill("")).collect()))
    assert sorted(map(tuple, collocations.phrase_counts(df.na.fill(""), shards=4).collect())) == expected
    monkeypatch.setattr(collocations, "SLOTS", {1: 16, 2: 16, 3: 16})
    monkeypatch.setattr(collocations, "BLOCK", 8)
    assert sorted(map(tuple, collocations.phrase_counts(df.na.fill("")).collect())) == expected


def test_terms_are_the_same_however_texts_are_cut_into_blocks(monkeypatch):
    rng = random.Random(10)
    texts = [" ".join(rng.choices(WORDS, k=rng.randrange(40))) for _ in range(200)]
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 200), pa.array(["s"] * 200), pa.array(texts)], ["lang", "source", "text"])
    terms = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t.encode().lower().decode()) for t in texts]
    for size in (10, 500, 1 << 20):
        monkeypatch.setattr(divergence, "TEXT_BYTES", size)
        n, docs = Counter(), Counter()
        for rows in divergence._term_rows(iter([batch])):
            for r in rows.to_pylist():
                n[r["term"]] += r["n"]
                docs[r["term"]] += r["docs"]
        assert n == Counter(w for t in terms for w in t) and docs == Counter(w for t in terms for w in set(t))


def test_small_chunks_change_no_divergence(made_up, monkeypatch):
    df, _ = made_up
    expected = sorted(map(tuple, divergence.source_divergence(df).collect()))
    monkeypatch.setattr(divergence, "CHUNK_TERMS", 3)
    monkeypatch.setattr(divergence, "RARE_CHUNK_TERMS", 3)
    monkeypatch.setattr(divergence, "CELL_WORDS", 2)
    assert sorted(map(tuple, divergence.source_divergence(df).collect())) == expected


#: Made-up pages and the text that a reader would call the article.
PAGES = {
    None: "", "": "", "no markup  at all": "no markup at all", "<p>one<p>two<br>three": "one two three",
    "<div class='menu'><a href='/'>Home</a></div>": "", "a &lt; b &amp;&nbsp;c &#xD800;": "a < b & c �", "<p>kept<!-- open comment": "kept",
    "<![if IE]><p>kept<![endif]>": "kept", "text <a href='unfinished": "text",
    """<html><head><title>Site</title><script>if (a < b) write("</p>")</script></head><body><header>The site</header>
       <nav><ul><li>One<li>Two</ul></nav><div class="cookie-banner">We use cookies</div><article><header><h1>A title</h1></header>
       <p>First <b>bold</b>ly told <p>Short.<form>Your mail <input></form><aside>See also</aside><div class="ad">Buy</div>
       <table><tr><td>cell<td>next</table></article><section id="comments"><article>I disagree</article></section>
       <footer>&copy; us</footer>""": "A title First boldly told Short. cell next",
    """<div id="wrap" class="has-sidebar"><div><a href="1">Home</a> <a href="2">News</a></div><div id="story"><h1>A title</h1><div>
       <p>A long paragraph that tells the story in many words and goes on for a while.</p><p>Short.</p>
       <p>Another long paragraph that tells more of the story in many words.</p></div></div><div><a href="3">More</a></div></div>""":
        "A title A long paragraph that tells the story in many words and goes on for a while. Short. "
        "Another long paragraph that tells more of the story in many words.",
}


def test_main_text_is_the_article(spark):
    pages = spark.createDataFrame([(i, h, "clash") for i, h in enumerate(PAGES)] * 2, "page_id long, html string, text string")
    found = main_text.with_main_text(pages).collect()
    assert len(found) == 2 * len(PAGES)
    for r in found:
        assert r.main_text == PAGES[r.html] and r.text == "clash"
    assert main_text.with_main_text(pages.limit(0)).count() == 0


def test_main_text_of_the_shipped_pages_is_everything_in_the_article(spark):
    pages = spark.read.parquet(f"{data_dir()}/sf0.001/pages.parquet")
    inside = F.regexp_replace(F.regexp_extract("html", r"(?s)<article>(.*)</article>", 1), "</?b>", "")
    plain = F.regexp_replace(F.regexp_replace(inside, "<[^>]*>", " "), "&amp;", "&")
    plain = F.trim(F.regexp_replace(F.regexp_replace(plain, "&[a-z]+;|&#[0-9]+;", "?"), r"\s+", " "))
    found = main_text.with_main_text(pages).filter(~F.col("html").rlike("&(?!amp;|copy;|middot;)"))
    assert found.count() > 0 and found.filter(F.col("main_text") != plain).count() == 0


def test_rare_phrases_do_not_pass_for_frequent_ones_however_many_there_are(spark, monkeypatch):
    """Made-up words: far more rare phrases than places, and one frequent phrase."""
    monkeypatch.setattr(collocations, "SLOTS", {1: 1 << 12, 2: 1 << 12, 3: 1 << 12})
    monkeypatch.setattr(collocations, "BLOCK", 1 << 8)
    rows = [("en", " ".join(f"w{i}x{k}" for k in range(2000)) + ". Often  seen\twords") for i in range(40)]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("lang_hash", F.xxhash64("lang"))
    reached = collocations._reached(docs.select("lang", "lang_hash", "text"), 10, 2).value
    assert [int(np.unpackbits(reached[n]).sum()) for n in (1, 2, 3)] == [3, 2, 1]
    found = {r["phrase"]: r["n"] for r in collocations.phrase_counts(docs.select("lang", "text")).collect()}
    assert found == {"": 40 * 2003, "often": 40, "seen": 40, "words": 40, "often seen": 40, "seen words": 40, "often seen words": 40}


def test_a_task_needs_little_memory_for_many_texts():
    """Made-up words: 8 MB of text in one batch."""
    rng = random.Random(12)
    texts = [" ".join(f"w{rng.randrange(9999)}" for _ in range(1400)) for _ in range(1000)]
    batch = pa.record_batch([pa.array(["en"] * 1000), pa.array([7] * 1000), pa.array(texts)], ["lang", "lang_hash", "text"])
    tracemalloc.start()
    words = sum(len(phrases.words_of(np.arange(len(phrases.starts)), 1)) for phrases, _ in collocations._texts(iter([batch])))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words == 1_400_000
    assert most < 48 << 20
