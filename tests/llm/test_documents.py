"""Corpus operators on documents, against plain Python versions over small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from salesmart.llm import bpe, jaccard_join, mixing, toxicity
from salesmart.llm.digest_index import DigestIndex
from salesmart.llm.storage import new_folder
from salesmart.llm.token_counts import token_count

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string"


def lower(text: str) -> str:
    return text.encode().lower().decode()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: random words, exact and near copies, and odd ones."""
    rng = random.Random(3)
    words = ["alpha", "Beta", "gamma", "delta", "it's", "we'll", "42", "naïve", "中文", "x" * 30, "end.", "!?", "a"]
    rows = {i: " ".join(rng.choices(words, k=rng.choice([1, 3, 5, 40, 200]))) for i in range(60)}
    for i in range(60, 90):
        part = rows[i - 60].split(" ")
        part[rng.randrange(len(part))] = "changed"
        rows[i] = " ".join(part)
    rows |= {90: None, 91: "", 92: " \n\t ", 93: rows[5].upper() if rows[5] else "", 94: rows[5], 95: "one  two",
             96: "ONE\ntwo", 97: "<|endoftext|> 's  \u00a0 x", 98: "word " * 30_000, 99: "Ä", 100: "ä", 101: "aaaaaaa" * 50}
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 3}", None, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_dedup_keeps_the_largest_id_and_the_index_persists(spark, docs, texts):
    folder = new_folder(spark, "test-index")
    first = {r.doc_id: r for r in DigestIndex(spark, folder, 4).add(docs).collect()}
    same = {}
    for i, t in texts.items():
        same.setdefault(lower(t or ""), []).append(i)
    for i, t in texts.items():
        group = same[lower(t or "")]
        assert (first[i].keep_id, first[i].group_size) == (max(group), len(group))
        assert bytes(first[i].digest) == hashlib.sha256(lower(t or "").encode()).digest()
    later = spark.createDataFrame([(500, "ONE  two"), (501, "new"), (502, "NEW")], "doc_id long, text string")
    assert {r.doc_id: r.keep_id for r in DigestIndex(spark, folder, 4).add(later).collect()} == {500: 95, 501: 502, 502: 502}


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    least = {i: i for i in sets}
    changed = True
    links = [(a, b) for a, b in combinations(sets, 2)
             if (sets[a] or sets[b]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= (least[a], least[b]) != (low, low)
            least[a] = least[b] = low
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert found == {i: (len(sets[i]), least[i]) for i in sets}


def test_large_groups_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "GROUP_DOCS", 20)
    monkeypatch.setattr(jaccard_join, "GROUP_SHINGLES", 2_000)
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*base[:i % 90], f"new{i}", *base[i % 90 + 1:]])) for i in range(1, 90)] + [(0, " ".join(base))]
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0} and len(found) == 90


def test_tokens_equal_the_library(docs, texts):
    library = Tokenizer.from_file(PATH)
    expected = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    assert {r.doc_id: r.token_ids for r in bpe.encode(docs, PATH).collect()} == expected
    counts = docs.select("doc_id", token_count(PATH).alias("n")).collect()
    assert {r.doc_id: r.n for r in counts} == {i: len(ids) for i, ids in expected.items()}
    back = {r.doc_id: r.decoded_sha256 for r in bpe.round_trip(docs, PATH).collect()}
    assert back == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in texts.items()}


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), (None, 0), ("d", 0)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found["a"] == 30 and found["d"] == 0 and found[None] == 0
    assert found["b"] == pytest.approx(970 * 2 / 3) and found["c"] == pytest.approx(970 / 3)


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rng = random.Random(1)
    rows = [(i, f"s{i % 4}" if i % 4 else None, rng.choice([0, 5, 80, 300, 2000])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mix = mixing.balanced_copies(docs, block_rows=200)
    assert sorted(map(tuple, mix.collect()), key=str) == sorted(map(tuple, mixing.balanced_copies(docs, block_rows=200).collect()), key=str)
    assert mix.count() == 3000 and mix.agg(F.max("copies")).first()[0] <= 3
    for r in mix.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.01)


def test_toxicity_finds_insults_it_has_not_seen_in_this_form(spark):
    """Ordinary and insulting texts are made up for the test."""
    rng = random.Random(2)
    plain = [a + b for a in ("lo", "mi", "ta", "re", "su") for b in ("na", "ker", "dol", "vis", "mo")]
    rows, labels = [], []
    for i in range(600):
        words, toxic = rng.choices(plain, k=60), int(i % 4 == 0)
        if toxic:
            for at in rng.sample(range(60), 5):
                words[at] = "zugwub" + rng.choice(plain)
        rows.append((i, " ".join(words)))
        if i < 400:
            labels.append((i, toxic))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    models = toxicity.fit(docs, spark.createDataFrame([*labels, (1, None), (7000, 1)], "doc_id long, toxic int"))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.score(models).alias("s")).collect()}
    assert sum((scores[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600)) >= 195
    assert scores[1000] == scores[1001] < 0.5


def test_toxicity_models_keep_rare_insults_however_few_entries_fit_memory(spark):
    """Ordinary and insulting texts are made up for the test."""
    rng = random.Random(3)
    plain = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(40)]
    rows = [(i, " ".join(rng.choices(plain, k=80) + ["zugwub"] * (i % 8 == 0))) for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, rows[0][1]), (1003, "Zugwub zugwubs  zugwub unseen")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(300)], "doc_id long, toxic int")
    held, joined = (
        {r.doc_id: r.score for r in toxicity.with_score(docs, toxicity.fit(docs, labels, entries=n)).collect()} for n in (10**6, 100))
    assert len(held) == len(rows) and joined == pytest.approx(held, abs=1e-9)
    assert all((joined[i] >= 0.5) == (i % 8 == 0) for i in range(300, 400))
    assert joined[1003] >= 0.5 > joined[1000] == joined[1001]


def test_scores_leave_other_columns_alone_whatever_the_size_of_the_models(spark):
    """The texts are made up for the test."""
    rows = [(i, "zugwub words there" if i % 2 else "plain words here", f"d{i}", i, -1.0) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, evidence long, score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    held, joined = (toxicity.with_score(docs, toxicity.fit(docs, labels, entries=n)) for n in (10**6, 1))
    assert held.columns == joined.columns == docs.columns
    for found in (held, joined):
        assert {(r.doc_id, r.digest, r.evidence, r.score >= 0) for r in found.collect()} == {(i, d, e, True) for i, _, d, e, _ in rows}


def test_unlabelled_texts_add_to_the_shared_backoff_only(spark):
    """The texts are made up for the test."""
    rows = [(i, "plain words here " * 5 if i % 2 else "zugwub words there " * 5) for i in range(60)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)], "doc_id long, toxic int")
    more = [(100 + i, f"{c}words {c}here {c}there") for i, c in enumerate("abcdefgh")]
    few, many = (toxicity.fit(spark.createDataFrame(r, "doc_id long, text string"), labels) for r in (rows, rows + more))
    assert few.sequences.keys.tolist() == many.sequences.keys.tolist()
    assert few.contexts.values.tolist() == many.contexts.values.tolist()
    assert few.sequences.values.tolist() != many.sequences.values.tolist()


def test_operators_take_empty_tables(spark, docs):
    none = docs.limit(0)
    assert DigestIndex(spark, new_folder(spark, "test-index"), 4).add(none).count() == 0
    assert jaccard_join.similar_documents(none).count() == bpe.encode(none, PATH).count() == 0
    assert mixing.balanced_copies(none.withColumn("size", F.lit(1).cast("long"))).count() == 0
    models = toxicity.fit(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(toxicity.score(models).alias("s")).filter("s >= 0.5").count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs, tmp_path):
    docs = docs.withColumn("toxicity", F.lit("checked"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(50)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "token_ids"] and result.count() > 0
