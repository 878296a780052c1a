"""URL filters: allow and block rules on hosts and paths, answered by a Bloom filter cascade.

The first filter of a cascade holds the listed keys.  Some keys of the corpus pass it by
mistake; since the corpus is at hand, these are found and held by the next filter, whose own
mistakes among the listed keys are held by a third one, and so on until none are left.  The
first level that rejects a key then decides exactly whether it is listed, for every key of
the corpus, without a join and with a few bits for each listed key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, group), F.lit("")) for group in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def candidate_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """Every key under which a rule could fit this URL, longest first.

    A rule fits if the URL's host ends with its host's labels and the path starts with its
    path, so for each shape -- number of host labels, length of the path -- a URL has at most
    one key.  Keys of equal length are ordered by the longer host.
    """
    keys = [
        F.when((F.size(F.split(host, r"\.")) >= labels) & (F.length(path) >= length) & (host != ""),
               F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length)))
        for labels, length in shapes
    ]
    if not keys:
        return F.array().cast("array<string>")
    sized = F.transform(F.filter(F.array(*keys), lambda k: k.isNotNull()),
                        lambda k: F.struct(-F.length(k), -F.length(F.substring_index(k, "/", 1)), k.alias("key")))
    return F.transform(F.array_sort(sized), lambda s: s["key"])


def _bit(key: Column, level: int, k: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), F.lit(k)), F.lit(bits))


class BloomFilter:
    """Bits of one level as 64-bit words, small enough to be part of the expression that reads them."""

    def __init__(self, keys: DataFrame, n_keys: int, level: int, false_rate: float):
        self.level = level
        self.hashes = max(1, round(-math.log2(false_rate)))
        self.bits = 64 * max(1, math.ceil(n_keys * self.hashes / math.log(2) / 64))
        places = F.explode(F.array(*(_bit(F.col("key"), level, k, self.bits) for k in range(self.hashes))))
        words = (
            keys.select(places.alias("bit"))
            .groupBy(F.floor(F.col("bit") / 64).cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("value"))
            .collect()
        )
        values = dict((r["word"], r["value"]) for r in words)
        self.text = ",".join(str(values.get(i, 0)) for i in range(self.bits // 64))

    def may_hold(self, key: Column) -> Column:
        words = F.split(F.lit(self.text), ",").cast("array<bigint>")
        return F.forall(
            F.array(*(_bit(key, self.level, k, self.bits) for k in range(self.hashes))),
            lambda bit: F.get(words, F.floor(bit / 64).cast("int")).bitwiseAND(
                F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))) != 0)


class FilterCascade:
    """Exact membership of the keys of ``universe`` in ``listed`` (both with a column ``key``).

    The first filter's error rate follows from how many keys the corpus has for each listed
    one, so that the later levels, too, hold about as many keys as are listed.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame):
        listed = listed.select("key").distinct()
        n_listed = listed.count()
        n_other = universe.agg(F.approx_count_distinct("key")).first()[0]
        self.levels: list[BloomFilter] = []
        inside, outside, n_inside = listed, universe, n_listed
        rate = min(0.5, math.sqrt(0.5) * n_listed / max(1, n_other))
        while n_inside:
            level = BloomFilter(inside, n_inside, len(self.levels), rate)
            self.levels.append(level)
            wrong = outside.filter(level.may_hold(F.col("key"))).select("key").distinct()
            if outside is universe:  # of which few keys are left here
                wrong = wrong.join(listed, "key", "left_anti")
            wrong = stored(wrong, "filter-errors")
            inside, outside, n_inside, rate = wrong, inside, wrong.count(), 0.5

    def holds(self, key: Column) -> Column:
        """True for listed keys, false for the other keys of the corpus."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            answer = F.when(~level.may_hold(key), F.lit(level.level % 2 == 1)).otherwise(answer)
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with the columns ``host, path, rule, verdict`` added.

    ``rules`` has ``key`` -- a host and the beginning of a path, like ``example.org/news/`` --
    and ``verdict``, ``allow`` or ``block``.  A rule fits its host and all subdomains.  Of the
    fitting rules the longest decides (of the same length, the one with the longer host; of
    the same key, ``allow``).  Without a fitting rule ``rule`` is null and the verdict
    ``allow``.  Columns of ``pages`` named like the added ones are replaced.
    """
    rules = stored(rules.select("key", "verdict"), "url-rules")
    shapes = [tuple(r) for r in rules.select(
        F.size(F.split(F.substring_index("key", "/", 1), r"\.")).alias("labels"),
        (F.length("key") - F.length(F.substring_index("key", "/", 1))).alias("length")).distinct().collect()]
    host, path = host_and_path(F.col(url))
    judged = pages.withColumns({"host": host, "path": path})
    keys = candidate_keys(F.col("host"), F.col("path"), sorted(shapes))
    universe = judged.select(F.explode(keys).alias("key"))
    blocked, allowed = (FilterCascade(rules.filter(F.col("verdict") == v), universe) for v in ("block", "allow"))
    return judged.withColumn(
        "rule", F.get(F.filter(keys, lambda key: blocked.holds(key) | allowed.holds(key)), F.lit(0))
    ).withColumn("verdict", F.when(F.col("rule").isNull() | allowed.holds(F.col("rule")), "allow").otherwise("block"))
