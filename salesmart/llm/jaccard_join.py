"""Near duplicates by the Jaccard similarity of five-word shingles, found with count-vector R-trees.

The shingles of a document are hashed into ``GROUPS`` groups; how many fall into each is a point.
Two documents share at most the sum of the lesser coordinates, so in an R-tree over these points
whole branches are passed over whose upper corner is too low.  One tree over a corpus would
have to be searched everywhere, because long random texts all lie close together; so there is one
for every set of documents that have a shingle in common among their ``KEYS`` least hashes.
Of two documents at the threshold, each of these is shared with a chance of 0.8, so that none is
has a chance of 0.2**16, under one in 10**11 -- and no chance at all up to 75 shingles.

What survives the bound is compared exactly: connected survivors are brought together and their
full shingle sets decide.  Documents with equal sets are one throughout.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import components
from salesmart.llm.storage import stored
from salesmart.llm.words import blocks, mix, shingles, spread, text_bytes, word_hashes

GROUPS = 256
KEYS = 16
#: Points in a node of the R-tree.
FANOUT = 16
#: Documents, and shingles, that one task's group holds; larger groups are split into pairs of parts.
GROUP_DOCS = 4_000
GROUP_SHINGLES = 8_000_000
#: Group counts are stored up to this; what is above is known from the number of shingles.
MOST = 255


def similar(overlap: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether sets with this overlap and sum of sizes have a similarity of 0.8 or more."""
    return 180 * overlap >= 80 * sizes


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for part in blocks(batch.column("text")):
            found, bounds = shingles(*word_hashes(*text_bytes(part)))
            sizes = np.diff(bounds)
            sums = [np.append(np.uint64(0), np.cumsum(mix(found + np.uint64(salt)), dtype=np.uint64)) for salt in (1, 2)]
            text = np.repeat(np.arange(len(part)), sizes)
            counts = np.bincount(text * GROUPS + (found >> np.uint64(32)).astype(np.int64) % GROUPS, minlength=len(part) * GROUPS)
            counts = np.minimum(counts, MOST).astype(np.uint8).reshape(len(part), GROUPS)
            kept = np.arange(len(found)) - bounds[:-1][text] < KEYS
            keys = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.minimum(sizes, KEYS))).astype(np.int32)),
                                            pa.array(found[kept].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(done, len(part)), pa.array(sizes.astype(np.int64)),
                 *(pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums), keys,
                 pa.array([c.tobytes() for c in counts], pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "keys", "counts"])
            done += len(part)


def shared_at_most(a: np.ndarray, a_above: np.ndarray, b: np.ndarray, b_above: np.ndarray) -> np.ndarray:
    """Upper bound of the overlap by group counts, and by what these leave out of each set."""
    return np.minimum(a, b).sum(axis=1, dtype=np.int64) + np.minimum(a_above, b_above)


class CountTree:
    """R-tree over count vectors, packed from the leaves up."""

    def __init__(self, counts: np.ndarray, above: np.ndarray, sizes: np.ndarray):
        # Near copies get close places in this order, and so share nodes.
        self.order = np.argsort(counts @ np.sqrt(np.arange(1, GROUPS + 1, dtype=np.float32)), kind="stable")
        self.levels = [(counts[self.order], above[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > FANOUT:
            upper, most, least = self.levels[-1]
            starts = np.arange(0, len(upper), FANOUT)
            self.levels.append((np.maximum.reduceat(upper, starts), np.maximum.reduceat(most, starts), np.minimum.reduceat(least, starts)))

    def search(self, counts: np.ndarray, above: int, size: int) -> np.ndarray:
        """The points that may share enough with one of these counts and this size."""
        at = np.arange(len(self.levels[-1][0]))
        for level in range(len(self.levels) - 1, -1, -1):
            upper, most, least = self.levels[level]
            at = at[similar(shared_at_most(upper[at], most[at], counts, above), least[at] + size)]
            if level:
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = at[at < len(self.levels[level - 1][0])]
        return self.order[at]


def span(n: int, neighbours: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Edges of a spanning forest; ``neighbours`` finds those of a node among the nodes not yet reached.

    Lower numbers go first.  When these are the most central nodes, a large group of copies is
    reached in a few steps and its other members need no search of their own.
    """
    open_ = np.ones(n, bool)
    for first in range(n):
        if not open_[first]:
            continue
        open_[first], queue = False, [first]
        while queue and open_.any():
            node = heapq.heappop(queue)
            found = neighbours(node, open_)
            open_[found] = False
            for other in found.tolist():
                heapq.heappush(queue, other)
            yield from ((node, other) for other in found.tolist())


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``keys`` in tables that end with a group, and where the groups begin (with the end last)."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = _starts(batch, keys)
        last = int(starts[-2])
        if rest and any(rest[-1].column(k)[-1].as_py() != batch.column(k)[0].as_py() for k in keys):
            table = pa.Table.from_batches(rest)
            yield table, _starts(table.combine_chunks().to_batches()[0], keys)
            rest = []
        if last:
            table = pa.Table.from_batches([*rest, batch.slice(0, last)])
            yield table, _starts(table.combine_chunks().to_batches()[0], keys)
            rest = []
        rest.append(batch.slice(last))
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, _starts(table.combine_chunks().to_batches()[0], keys)


def _starts(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    new = np.zeros(batch.num_rows + 1, bool)
    new[0] = new[-1] = True
    for k in keys:
        column = batch.column(k).to_numpy(zero_copy_only=False)
        new[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _may_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the documents of each key that the counts allow; enough to connect all that are."""
    for table, starts in whole_groups(batches, ["key", "low", "high"]):
        ids, sizes = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy()
        many = np.repeat(np.diff(starts), np.diff(starts))
        rows = np.flatnonzero(many > 1)
        counts = np.frombuffer(b"".join(table["counts"].take(pa.array(rows)).to_pylist()), np.uint8)
        counts, ids, sizes, many = counts.reshape(-1, GROUPS), ids[rows], sizes[rows], many[rows]
        above = sizes - counts.sum(axis=1, dtype=np.int64)
        group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[rows]
        for away in range(1, FANOUT):  # groups that fill no more than one node
            at = np.flatnonzero((group[away:] == group[:-away]) & (many[away:] <= FANOUT))
            other = at + away
            shared = shared_at_most(counts[at], above[at], counts[other], above[other])
            close = similar(shared, sizes[at] + sizes[other])
            yield _pairs(ids[at[close]], ids[other[close]])
        large = np.flatnonzero(many > FANOUT)
        for own in np.split(large, np.flatnonzero(np.diff(group[large])) + 1):
            if len(own):
                central = np.minimum(counts[own], counts[own].mean(axis=0).astype(np.uint8) + 1).sum(axis=1) / sizes[own]
                own = own[np.argsort(-central, kind="stable")]
                points, tree = counts[own], CountTree(counts[own], above[own], sizes[own])

                def allowed(node: int, open_: np.ndarray) -> np.ndarray:
                    found = tree.search(points[node], above[own[node]], sizes[own[node]])
                    return found[open_[found]]

                edges = np.array(list(span(len(own), allowed)), np.int64).reshape(-1, 2)
                yield _pairs(ids[own[edges[:, 0]]], ids[own[edges[:, 1]]])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """True links within each group, by comparing full shingle sets; enough to connect all that are."""
    for table, starts in whole_groups(batches, ["cluster", "low", "high"]):
        for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            rows = table.slice(start, end - start)
            ids = rows["doc_id"].to_numpy()
            parts = [shingles(*word_hashes(*text_bytes(p))) for chunk in rows["text"].chunks for p in blocks(chunk)]
            sizes = np.concatenate([np.diff(bounds) for _, bounds in parts])
            sets = np.unique(np.concatenate([found for found, _ in parts]), return_inverse=True)[1]
            begins = np.cumsum(sizes) - sizes
            central = np.argsort(-np.add.reduceat(np.bincount(sets)[sets], begins) / sizes, kind="stable")
            sets, ids, sizes = sets[spread(begins[central], sizes[central])], ids[central], sizes[central]
            begins = np.cumsum(sizes) - sizes
            # For each shingle the documents that have it.
            owners = np.repeat(np.arange(len(ids)), sizes)[np.argsort(sets, kind="stable")]
            many = np.bincount(sets)
            firsts = np.cumsum(many) - many

            def linked(node: int, open_: np.ndarray) -> np.ndarray:
                own = sets[begins[node]:begins[node] + sizes[node]]
                overlap = np.bincount(owners[spread(firsts[own], many[own])], minlength=len(ids))
                return np.flatnonzero(open_ & similar(overlap, sizes + sizes[node]))

            edges = np.array(list(span(len(ids), linked)), np.int64).reshape(-1, 2)
            yield _pairs(ids[edges[:, 0]], ids[edges[:, 1]])


def _in_parts(rows: DataFrame, key: str, parts: str) -> DataFrame:
    """Each row in all pairs of parts of its group that contain its own, so any two rows meet somewhere."""
    own = F.pmod(F.xxhash64("doc_id"), F.col(parts))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    return (rows.withColumn("_own", own).withColumn("_other", other)
            .withColumn("low", F.least("_own", "_other")).withColumn("high", F.greatest("_own", "_other"))
            .drop("_own", "_other", parts)
            .repartition(key, "low", "high").sortWithinPartitions(key, "low", "high", "doc_id"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Words are runs of characters other than spaces and 0x09-0x0D, with A-Z lower-cased.  A text of
    one to four words has its whole word sequence as one shingle; null, empty and blank texts
    have none and link with nothing.  ``component_id`` is the smallest id that links lead to.
    """
    docs = docs.select("doc_id", "text")
    features = stored(docs.mapInArrow(_features, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, counts binary"),
                      "shingle-features")
    sets = stored(features.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id")), "shingle-sets")
    points = features.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    hot = (points.select(F.explode("keys").alias("key")).groupBy("key").count().filter(F.col("count") > GROUP_DOCS)
           .select("key", F.ceil(F.col("count") / GROUP_DOCS).alias("parts")))
    keyed = (points.select(F.explode("keys").alias("key"), "doc_id", "n_shingles", "counts")
             .join(stored(hot, "shingle-hot-keys"), "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long"))))
    candidates = components(_in_parts(keyed, "key", "parts").mapInArrow(_may_link, "a long, b long").distinct())

    clusters = stored(candidates.withColumnRenamed("component", "cluster").withColumnRenamed("id", "doc_id")
                      .join(features.select("doc_id", "n_shingles"), "doc_id"), "shingle-clusters")
    sizes = stored(clusters.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("parts")), "shingle-cluster-sizes")
    grouped = docs.join(clusters.select("doc_id", "cluster"), "doc_id").join(sizes, "cluster")
    linked = components(_in_parts(grouped, "cluster", "parts").mapInArrow(_links, "a long, b long"))

    named = stored(sets.join(linked.withColumnRenamed("id", "first_id"), "first_id", "left"), "shingle-components")
    return features.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
