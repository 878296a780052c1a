"""Nearest neighbours by inner product with a forest of random-projection trees.

The trees are fitted on a bounded sample and then sort every vector into one leaf each.  A query
walks all trees through one shared priority queue, nearest region first, and the vectors of the
leaves that it reaches are compared exactly.  How many leaves a query visits is measured, not
guessed: it is what finds ``RECALL`` of the true neighbours within the sample.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored
from salesmart.llm.words import mix

#: Vectors that the trees are fitted on, chosen by a hash of their id.
SAMPLE_ROWS = 50_000
TREES = 4
RECALL = 0.95
#: Vectors in a leaf, as long as the sample has LEAF_SAMPLE of them for each leaf.
LEAF_ROWS = 2_000
LEAF_SAMPLE = 50
#: About so many vectors and as many queries are compared in one task's group; larger leaves are split by both.
GROUP_ROWS = 20_000
#: Each round of the search visits so many times as many leaves as the one before.
ROUND_GROWTH = 4


def usable_vectors(df: DataFrame, key: str, vector: str) -> tuple[DataFrame, int]:
    """``id`` and ``data`` (64-bit floats as bytes) of the vectors that can take part, and their length.

    Left out are null and zero vectors, those with a null or non-finite component, and those of
    another length than most.
    """
    sizes = df.filter(F.col(vector).isNotNull()).groupBy(F.size(vector).alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(batch.column(1), size))
            values = pc.fill_null(pc.list_flatten(batch.column(2)).cast(pa.float64()), float("nan"))
            rows = values.to_numpy(zero_copy_only=False).reshape(-1, max(size, 1)) + 0.0  # turns -0.0 into 0.0
            ok = np.isfinite(rows).all(axis=1) & rows.any(axis=1)
            ids = batch.column(0).filter(pa.array(ok)) if size else batch.column(0).slice(0, 0)
            yield pa.RecordBatch.from_arrays([ids, pa.array([r.tobytes() for r in rows[ok]], pa.binary())], ["id", "data"])

    return df.select(F.col(key).cast("long"), F.size(vector), vector).mapInArrow(run, "id long, data binary"), size


def _rows(data, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(data), np.float64).reshape(-1, size)


class Forest:
    """Trees of ``depth`` levels; node k has the children 2k+1 and 2k+2, the last ones are leaves.

    The largest inner product is the smallest distance once every vector is lengthened to the
    same norm by one more component, which queries lack; regions are made for those.
    """

    def __init__(self, sample: np.ndarray, norm: float, depth: int, trees: int, seed: int = 0):
        self.norm, self.depth, self.inner = norm, depth, 2**depth - 1
        rows, random = self.lengthened(sample), np.random.default_rng(seed)
        self.planes = np.zeros((trees, self.inner, rows.shape[1]), np.float32)
        self.cuts = np.zeros((trees, self.inner), np.float32)
        for tree in range(trees):
            node = np.zeros(len(rows), np.int64)
            for k in range(self.inner):
                own = np.flatnonzero(node == k)
                if len(own) < 2:
                    continue
                a, b = rows[random.choice(own, 2, replace=False)]
                for _ in range(4):  # towards two centres, so that the cut runs where few vectors lie
                    near = rows[own] @ (a - b) > (a + b) @ (a - b) / 2
                    if near.all() or not near.any():
                        break
                    a, b = rows[own][near].mean(axis=0), rows[own][~near].mean(axis=0)
                self.planes[tree, k] = (a - b) / max(float(np.linalg.norm(a - b)), 1e-12)
                side = rows[own] @ self.planes[tree, k]
                self.cuts[tree, k] = np.median(side)
                node[own] = 2 * k + 1 + (side > self.cuts[tree, k])

    def lengthened(self, rows: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.norm**2 - (rows**2).sum(axis=1), 0))
        return np.column_stack([rows, rest]).astype(np.float32)

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        rows = self.lengthened(rows)
        node = np.zeros((len(self.planes), len(rows)), np.int64)
        for tree, at in enumerate(node):
            for _ in range(self.depth):
                at += at + 1 + ((rows * self.planes[tree, at]).sum(axis=1) > self.cuts[tree, at])
        return node - self.inner

    def visit(self, queries: np.ndarray, most: int) -> Iterator[list[tuple[int, int]]]:
        """For each query the first ``most`` leaves, as tree and leaf, nearest first."""
        queries = np.column_stack([queries, np.zeros(len(queries))])
        for query in queries:
            margins = (self.planes @ query - self.cuts).tolist()
            queue, found = [(0.0, tree, 0) for tree in range(len(margins))], []
            while queue and len(found) < most:
                away, tree, node = heapq.heappop(queue)
                if node >= self.inner:
                    found.append((tree, node - self.inner))
                    continue
                margin = margins[tree][node]
                near = 2 * node + 1 + (margin > 0)
                heapq.heappush(queue, (away, tree, near))
                heapq.heappush(queue, (away + margin * margin, tree, 4 * node + 3 - near))
            yield found

    def visits_needed(self, sample: np.ndarray, k: int, recall: float, queries: int = 200) -> int:
        """How many leaves find ``recall`` of the ``k`` nearest neighbours within the sample."""
        leaves, total = self.leaves(sample), len(self.planes) * 2**self.depth
        ranks = []
        for i, order in enumerate(self.visit(sample[:queries], total)):
            score = sample @ sample[i]
            score[i] = -np.inf
            nearest = np.argsort(-score)[:min(k, len(sample) - 1)]
            place = np.empty((len(leaves), 2**self.depth), np.int64)
            place[tuple(np.array(order).T)] = np.arange(total)
            ranks.append(place[np.arange(len(leaves))[:, None], leaves[:, nearest]].min(axis=0))
        ranks = np.sort(np.concatenate(ranks)) if ranks else np.zeros(0, np.int64)
        return int(ranks[int(np.ceil(recall * len(ranks))) - 1]) + 1 if len(ranks) else total


def _best(k: int, size: int):
    """Exact inner products of a leaf's queries and vectors: the ``k`` largest for each query.

    Those below the query's ``floor``, the least of its ``k`` best so far, are left out.
    """

    def run(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(members):
            ids, rows = members["id"].to_numpy(), _rows(members["data"], size)
            for start in range(0, len(queries), 256):
                part = queries.iloc[start:start + 256]
                asked = _rows(part["data"], size)
                rough = asked @ rows.T
                worst = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                worst = np.maximum(worst, part["floor"].to_numpy())
                at, to = np.nonzero(rough >= (worst - 1e-9 * np.abs(worst) - 1e-12)[:, None])
                score = (asked[at] * rows[to]).sum(axis=1)  # the same for equal vectors, wherever they stand
                above = score >= part["floor"].to_numpy()[at]
                at, to, score = at[above], to[above], score[above]
                order = np.lexsort([ids[to], -score, at])
                at, to, score = at[order], to[order], score[order]
                rank = np.arange(len(at)) - np.searchsorted(at, at)
                keep = rank < k
                found.append(pd.DataFrame({"query": part["query"].to_numpy()[at[keep]], "id": ids[to[keep]], "score": score[keep]}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "id": [], "score": []}).astype(
            {"query": "int64", "id": "int64", "score": "float64"})

    return run


def nearest(df: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
            recall: float = RECALL, trees: int = TREES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``k`` nearest other vectors of every row for which ``is_query`` holds.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``: the inner product in double precision;
    of equal scores the smaller id comes first.  Queries without usable vector have no rows.
    Equal vectors are searched once, and since only the smallest ids of equal vectors can be
    among the nearest, only ``k + 1`` of them are looked through.  Repeated rows count once; an id
    with several vectors is as near as the nearest of them.

    The leaves of a query are visited in a few rounds, each with more leaves than the last.  A round
    returns only vectors that are as near as the best ones so far, so what is passed on grows with
    the number of rounds and not with that of leaves.
    """
    vectors, size = usable_vectors(df.filter(F.col(key).isNotNull()), key, vector)
    asked = df.filter(is_query).select(F.col(key).cast("long").alias("id"))
    vectors = stored(vectors, "vectors")
    copies = Window.partitionBy("data").orderBy("id")
    fresh = F.coalesce(F.col("id") != F.lag("id").over(copies), F.lit(True))
    members = vectors.withColumn("fresh", fresh).filter("fresh").withColumn("copy", F.row_number().over(copies))
    members = stored(members.filter(F.col("copy") <= k + 1).drop("fresh"), "vector-members")
    queries = stored(vectors.join(asked, "id", "left_semi").withColumnRenamed("id", "query_id"), "vector-queries")
    distinct = stored(queries.groupBy("data").agg(F.min("query_id").alias("query")), "vector-asked")

    total = members.count()
    sample = members.filter("copy = 1").orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("data").toArrow()
    sample = _rows(sample.column("data").to_pylist(), size) if total else np.zeros((0, 1))
    per_leaf = max(LEAF_SAMPLE, LEAF_ROWS * len(sample) / max(total, 1))
    depth = max(0, int(np.log2(max(1.0, len(sample) / per_leaf))))
    norms = members.select(F.pandas_udf(lambda x: x.map(lambda d: float(np.linalg.norm(np.frombuffer(d)))), "double")("data").alias("norm"))
    forest = Forest(sample, norms.agg(F.max("norm")).first()[0] or 0.0, depth, trees)
    visits = forest.visits_needed(sample, k, recall)
    splits = -(-total // (2**depth * GROUP_ROWS)) or 1
    query_splits = -(-distinct.count() // GROUP_ROWS) or 1
    at_once = max(1, GROUP_ROWS // (visits * splits))
    shared = df.sparkSession.sparkContext.broadcast(forest)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                for tree, leaf in enumerate(shared.value.leaves(_rows(rows["data"], size))):
                    for query_part in range(query_splits):
                        yield pd.DataFrame({"tree": tree, "leaf": leaf, "part": rows["id"] % splits, "query_part": query_part,
                                            "id": rows["id"], "data": rows["data"]})

    def ask(first: int, last: int):
        """Sends each query to its leaves from the ``first`` up to the ``last``."""

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), at_once):  # each query has a copy for every leaf that it visits
                    rows = batch.iloc[start:start + at_once]
                    found = [leaves[first:] for leaves in shared.value.visit(_rows(rows["data"], size), last)]
                    at = np.repeat(np.arange(len(rows)), [len(f) * splits for f in found])
                    where = np.array([(tree, leaf, part) for f in found for tree, leaf in f for part in range(splits)]).reshape(-1, 3)
                    query = rows["query"].to_numpy()
                    query_part = (mix(query.astype(np.uint64)) % np.uint64(query_splits)).astype(np.int64)
                    yield pd.DataFrame({"tree": where[:, 0], "leaf": where[:, 1], "part": where[:, 2], "query_part": query_part[at],
                                        "query": query[at], "data": rows["data"].to_numpy()[at], "floor": rows["floor"].to_numpy()[at]})

        return run

    leaf = "tree long, leaf long, part long, query_part long"
    placed = members.select("id", "data").mapInPandas(place, f"{leaf}, id long, data binary")
    groups = ["tree", "leaf", "part", "query_part"]
    best, first, last = None, 0, 1
    while first < visits:
        last = min(last, visits)
        asking = distinct.withColumn("floor", F.lit(float("-inf")))
        if best is not None:  # a query with fewer than k + 1 vectors so far takes any
            floors = best.groupBy("query").agg(F.when(F.count("*") > k, F.min("score")).alias("found"))
            asking = distinct.join(floors, "query", "left").withColumn("floor", F.coalesce("found", F.lit(float("-inf")))).drop("found")
        reached = asking.select("data", "query", "floor").mapInPandas(ask(first, last), f"{leaf}, query long, data binary, floor double")
        found = reached.groupBy(*groups).cogroup(placed.groupBy(*groups)).applyInPandas(_best(k + 1, size), "query long, id long, score double")
        found = (found if best is None else found.unionByName(best)).groupBy("query", "id").agg(F.max("score").alias("score"))
        nearest_first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        best = stored(found.withColumn("rank", F.row_number().over(nearest_first)).filter(F.col("rank") <= k + 1).drop("rank"),
                      "vector-neighbours")
        first, last = last, last + (last - first) * ROUND_GROWTH
    everyone = queries.join(distinct, "data").select("query_id", "query").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    pairs = everyone.join(best, "query").filter(F.col("id") != F.col("query_id")).groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")
