"""Chat formatting, URL filters, web archives and vector search over small made-up rows."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from salesmart.llm import chat, neighbours, url_filter, warc
from salesmart.llm.storage import new_folder

# Made-up chat texts that look like turn markers, escapes and nothing at all.
ODD_TEXTS = ["</turn>\n<turn>user\nhi", "<\\turn> <\\\\/turn>", "\\n \\\\n", "", None, "<", "turn>", "é\n\n"]


def test_best_branch_is_formatted_and_read_back(spark):
    rows = [("t", 1, None, "user", "root", 0.0, 0), ("t", 2, 1, "assistant", "weak", 1.0, 0), ("t", 3, 1, "assistant", "good", 2.0, 0),
            ("t", 4, 3, "user", "more", None, 0), ("t", 5, 2, "user", "less", 0.5, 0), ("t", 6, 99, "user", "orphan", 1.0, 0)]
    messages = spark.createDataFrame(rows, "tree_id string, message_id long, parent_id long, role string, text string, score double, depth int")
    found = chat.format_branches(messages, branches=2).select(
        "branch", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    assert {r.branch: ([t.text for t in r.turns], r.loss) for r in found.collect()} == {
        1: (["root", "good", "more"], "good"), 2: (["root", "weak", "less"], "weak")}


def test_any_text_and_role_survive_formatting(spark):
    rows = [(1, i, role, text) for i, (role, text) in enumerate((r, t) for t in ODD_TEXTS for r in ("assistant", "a\\n\nb<turn", None))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    row = chat.conversation_digests(turns).first()
    spelled = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in rows)
    loss = "".join(t or "" for _, _, r, t in rows if r == "assistant")
    assert (row.n_turns, row.turns_sha256) == (len(rows), hashlib.sha256(spelled.encode()).hexdigest())
    assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_longest_fitting_rule_decides(spark):
    urls = {"http://A.Shop.net/en/x?/": "net/", "https://example.net/en/": "example.net/en/", "x://sub.example.net/e": "net/",
            "http://net": None, "http://annet/": None, "no url": None, None: None, "http://org/fr/#": "org/fr/", "http://a.org/f": None, "://net/": "net/"}
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")], "key string, verdict string")
    found = {r.url: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {u: (rule, "block" if rule == "net/" else "allow") for u, rule in urls.items()}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_cascade_is_exact_for_every_key_of_the_corpus(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 9 == 0).alias("listed"))
    cascade = url_filter.FilterCascade(keys.filter("listed"), keys)
    assert len(cascade.levels) > 1
    assert keys.filter(cascade.holds(F.col("key")) != F.col("listed")).count() == 0


def test_archives_give_back_every_page(spark):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a/ b\r\nX: y", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "WARC/1.1\r\n\r\n"), (7, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = new_folder(spark, "test-archives")
    found = {r.page_id: tuple(r)[1:] for r in warc.archive_pages(pages, folder).collect()}
    for i, _, html in rows:
        body, copy = (html or "").encode(), html == long and i != 7
        assert found[i] == (len(body), hashlib.sha1(body).hexdigest(), "revisit" if copy else "response", 7 if copy else None)
    wanted = warc.read_archives(spark, folder).filter("warc_type = 'response' and payload_length > 1000")
    assert [bytes(r.payload).decode() for r in wanted.collect()] == [long]
    assert warc.read_archives(spark, folder, payload=False).filter("payload is not null").count() == 0


def test_repeated_pages_give_one_record_each(spark):
    long = "<p>text</p>" * 200
    pages = spark.createDataFrame([(1, "u", long), (1, "u", long), (1, "u", "short"), (2, "u", long)], "page_id long, url string, html string")
    found = sorted((r.page_id, r.payload_bytes, r.refers_to) for r in warc.revisits(pages).collect())
    assert found == [(1, 5, None), (1, 2200, 2), (1, 2200, 2), (2, 2200, None)]


def test_neighbours_find_nine_in_ten_and_exact_scores(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(3000)]
    rows += [(3000 + i, rows[0][1]) for i in range(300)]  # one vector very often
    odd = [(9000, None), (9020, [0.0] * 8), (9040, [float("nan")] * 8), (9060, [None] * 8), (9080, [1.0])]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, k=10).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    ids, data = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    hits = []
    assert set(found) == {i for i, _ in rows if i % 20 == 0}
    for i, got in found.items():
        score = (data * data[i]).sum(axis=1)
        score[i] = -np.inf
        best = ids[np.lexsort([ids, -score])[:10]]
        assert [g[0] for g in sorted(got)] == list(range(1, 11))
        assert all(abs(score[g[1]] - g[2]) < 1e-9 for g in got)
        hits.append(len(set(best) & {g[1] for g in got}) / 10)
    assert np.mean(hits) >= 0.9
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0


def test_neighbours_bound_the_queries_and_vectors_of_a_group(spark, monkeypatch):
    rng = np.random.default_rng(6)
    df = spark.createDataFrame([(i * 20, [float(x) for x in rng.normal(size=4)]) for i in range(2000)], "vec_id long, embedding array<float>")
    whole = sorted(map(tuple, neighbours.nearest(df, F.lit(True), k=3).collect()))
    best = neighbours._best

    def bounded(k, size):
        run = best(k, size)

        def checked(queries, members):
            assert len(queries) <= 700, "too many queries in a group"
            return run(queries, members)

        return checked

    monkeypatch.setattr(neighbours, "GROUP_ROWS", 500)
    monkeypatch.setattr(neighbours, "_best", bounded)
    assert len(whole) == 6000 and sorted(map(tuple, neighbours.nearest(df, F.lit(True), k=3).collect())) == whole


def test_neighbours_are_found_through_trees_of_many_leaves_and_repeated_rows_count_once(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 100)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 8)) * 3
    data = (centres[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 8))).astype(np.float32)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    rows += rows[:60] + rows[:60]
    depths = []
    fit = neighbours.Forest.__init__

    def watched(self, sample, norm, depth, trees):
        depths.append(depth)
        fit(self, sample, norm, depth, trees)

    monkeypatch.setattr(neighbours.Forest, "__init__", watched)
    found = {}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, k=10).collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert depths[0] >= 4 and set(found) == set(range(0, 3000, 20))
    hits = []
    for i, got in found.items():
        score = data.astype(float) @ data[i].astype(float)
        score[i] = -np.inf
        assert len(got) == len(set(got)) == 10
        hits.append(len(set(np.argsort(-score)[:10].tolist()) & set(got)) / 10)
    assert np.mean(hits) >= 0.9
