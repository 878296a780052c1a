"""How far the sources of a language differ in their words.

Every group of documents (a language and a source) has a count for each term.  Within a chunk of
terms, the terms that share a count in a group form a set, stored as bits.  The number of terms
with count a in one group and count b in another is then one AND and one popcount, and all terms
of such a cell add the same amount to the divergence of the two groups.  Terms that a group lacks
are the complement of its other sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored
from salesmart.llm.words import blocks

#: Everything but letters and characters outside ASCII separates terms.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCS = 3
TOP_TERMS = 200
#: Probabilities are counted in parts of this.
SCALE = 1_000_000_000
#: Terms in a chunk; the rarer they are, the fewer different counts they have and the more fit.
CHUNK_TERMS, RARE_CHUNK_TERMS = 512, 65_536
CELL_WORDS = 1 << 22
#: Texts are split into terms in blocks of about so many bytes.
TEXT_BYTES = 16 << 20


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per block of texts and group.

    Terms and groups are numbered within the block, so that sorting numbers does the counting.
    """
    for batch in batches:
        start = 0
        for texts in blocks(batch.column(2), TEXT_BYTES):
            names = [batch.column(c).slice(start, len(texts)).dictionary_encode() for c in (0, 1)]
            lang, source = (c.indices.to_numpy().astype(np.int64) for c in names)
            start += len(texts)
            # In this order: Arrow misreads a part of a column that is cast first.
            words = pc.split_pattern_regex(pc.ascii_lower(texts).cast(pa.large_string()), SEPARATORS)
            terms = pc.list_flatten(words).dictionary_encode()
            size, sources = max(len(terms.dictionary), 1), max(len(names[1].dictionary), 1)
            in_text = np.sort(pc.list_parent_indices(words).to_numpy().astype(np.int64) * size + terms.indices.to_numpy())
            first = _runs(in_text)
            times, text, term = np.diff(np.append(first, len(in_text))), in_text[first] // size, in_text[first] % size
            in_group = (lang[text] * sources + source[text]) * size + term
            order = np.argsort(in_group, kind="stable")
            in_group, times = in_group[order], times[order]
            first = _runs(in_group)
            if not len(first):
                continue
            group, term = in_group[first] // size, in_group[first] % size
            rows = pa.RecordBatch.from_arrays([
                names[0].dictionary.take(pa.array(group // sources)), names[1].dictionary.take(pa.array(group % sources)),
                terms.dictionary.take(pa.array(term)).cast(pa.string()), pa.array(np.add.reduceat(times, first)),
                pa.array(np.diff(np.append(first, len(in_group))))], ["lang", "source", "term", "n", "docs"])
            yield rows.filter(pc.not_equal(rows.column(2), ""))  # texts that begin or end with a separator have an empty term


def _share(count: Column | str, words: str, terms: str) -> Column:
    """The smoothed probability of a count, as whole parts of ``SCALE``, from 1 up."""
    n = (F.col(count) if isinstance(count, str) else count).cast("decimal(18,0)") + 1
    total = F.greatest(F.col(words) + F.col(terms), F.lit(1)).cast("decimal(19,0)")
    return F.lit(1) + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * n, total)


def _pair_values(key, terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """What the terms of one chunk add to the divergence of each group from each other one."""
    if not len(groups):
        return pd.DataFrame({"lang": [], "source": [], "item": [], "value": []}).astype({"value": "int64"})
    at, names = pd.factorize(terms["term"])
    size = -(-len(names) // 64) * 64
    own = {source: rows for source, rows in terms.assign(at=at).groupby("source")}
    bits, shares, starts = [], [], []
    for source, zero in zip(groups["source"], groups["zero"]):
        rows = own.get(source, terms.assign(at=at).iloc[:0])
        levels, level = np.unique(rows["share"].to_numpy(np.int64), return_inverse=True)
        sets = np.zeros((len(levels) + 1, size), bool)
        sets[level, rows["at"].to_numpy()] = True
        sets[-1, :len(names)] = ~sets[:, :len(names)].any(axis=0)
        starts.append(sum(map(len, shares)))
        bits.append(np.packbits(sets, axis=1).view(np.uint64))
        shares.append(np.append(levels, zero))
    every, other = np.concatenate(bits), np.concatenate(shares)
    found = []
    for source, sets, share in zip(groups["source"], bits, shares):
        values, step = np.zeros(len(starts), np.int64), max(1, CELL_WORDS // every.size)
        for first in range(0, len(sets), step):
            cells = np.bitwise_count(sets[first:first + step, None] & every[None]).sum(axis=2, dtype=np.int64)
            p = share[first:first + step, None]
            values += np.add.reduceat((cells * ((p - other) ** 2 // other)).sum(axis=0), starts)
        found.append(pd.DataFrame({"lang": key[0], "source": source, "item": groups["source"], "value": values}))
    out = pd.concat(found)
    return out[out["source"] != out["item"]]


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Divergence of each source from every other one of its language, and the terms that mark it.

    Returns ``lang, source, part, item, value, rank``.  In part ``pair`` the item is the other
    source and the value the sum, over the language's terms, of (p - q)^2 / q; in part ``term`` it
    is a term that the source uses more than its language does, for the ``top`` highest values.
    Terms in fewer than ``least_docs`` documents of the language are left out.  Null texts,
    languages and sources count as empty; groups without terms take part with all counts 0.
    Repeated rows count as documents of their own.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    by_term = Window.partitionBy("lang", "term")
    # Blocks are summed up already, so rows go to their term at once and all sums over it stay there.
    counts = docs.mapInArrow(_term_rows, "lang string, source string, term string, n long, docs long").repartition("lang", "term")
    counts = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = counts.withColumns({"in_docs": F.sum("docs").over(by_term), "total": F.sum("n").over(by_term),
                                 "first": F.row_number().over(by_term.orderBy("source")) == 1})
    counts = stored(counts.filter(F.col("in_docs") >= least_docs).withColumn("size", F.floor(F.log2("total")).cast("int"))
                    .drop("docs", "in_docs"), "divergence-terms")

    sizes = counts.filter("first").groupBy("lang", "size").agg(F.count("*").alias("terms"), F.sum("total").alias("words"))
    langs = docs.select("lang").distinct().join(sizes.groupBy("lang").agg(F.sum("terms").alias("lang_terms"), F.sum("words").alias("lang_words")),
                                                "lang", "left").na.fill(0)
    groups = docs.select("lang", "source").distinct().join(langs, "lang").join(
        counts.groupBy("lang", "source").agg(F.sum("n").alias("words")), ["lang", "source"], "left").na.fill(0)
    groups = stored(groups.withColumn("zero", _share(F.lit(0), "words", "lang_terms")), "divergence-groups")
    fit = F.greatest(F.lit(CHUNK_TERMS), F.floor(F.lit(RARE_CHUNK_TERMS) / F.pow(F.lit(2), "size")))
    chunks = stored(sizes.select("lang", "size", F.ceil(F.col("terms") / fit).cast("int").alias("chunks")), "divergence-chunks")

    known = counts.join(groups, ["lang", "source"]).withColumns({
        "share": _share("n", "words", "lang_terms"), "lang_share": _share("total", "lang_words", "lang_terms")})
    dealt = known.join(chunks, ["lang", "size"]).select(
        "lang", "size", F.pmod(F.xxhash64("term"), "chunks").cast("int").alias("chunk"), "term", "source", "share")
    everyone = chunks.select("lang", "size", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")).join(
        groups.select("lang", "source", "zero"), "lang")
    key = ["lang", "size", "chunk"]
    values = dealt.groupBy(*key).cogroup(everyone.groupBy(*key)).applyInPandas(_pair_values, "lang string, source string, item string, value long")
    values = values.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    names = groups.select("lang", "source")
    pairs = names.join(names.withColumnRenamed("source", "item"), "lang").filter("source != item").join(
        values, ["lang", "source", "item"], "left").na.fill(0, ["value"]).withColumn("part", F.lit("pair"))

    above = F.col("share") - F.col("lang_share")
    terms = known.filter(above > 0).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                           F.call_function("div", above * above, F.col("lang_share")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = terms.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).select(*ranked.columns).unionByName(ranked)
