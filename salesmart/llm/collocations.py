"""Phrases whose words belong together, mined by dynamic itemset counting.

The texts are dealt over a few shards that are scanned in turn, again and again.  The first scans
count single words.  As soon as both parts of a longer phrase have reached the threshold, the next
shard counts it too, so lengths overlap instead of waiting for each other; each phrase is counted
for one full cycle of shards.  Phrases are counted by a code of 40 bits, spread over the cluster.
Tasks only get one bit for each place in a table of fixed size, set when a phrase of that place has
reached the threshold: rare phrases, however many, fill no place.  Phrases may share a code or a
place, so they can only be taken for more frequent than they are: what has no bit is surely rare.
One last scan counts the others exactly, which are few.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored
from salesmart.llm.words import blocks, mix, spans_hash, spread, text_bytes

MOST_WORDS = 3
LEAST_COUNT = 10
SHARDS = 2
#: Places for the frequent phrases of each length, a power of two.  All lengths together take 24 MB in a task.
SLOTS = {1: 1 << 26, 2: 1 << 26, 3: 1 << 26}
#: Phrases are summed up in groups that share a block of this many places.
BLOCK = 1 << 18
#: A task sums up its phrases whenever it holds this many of one length.
MOST_HELD = 1 << 22
#: Texts are looked at in blocks of about so many bytes; a task takes some 50 times as much memory for one.
TEXT_BYTES = 1 << 19
#: A phrase is dropped when a longer one that holds it has at least this share of its occurrences, in percent.
CONTAINED_PCT = 50
TOP = 2_000

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_ENDS_WORD = _ENDS_PIECE.copy()
_ENDS_WORD[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class _Phrases:
    """All phrases of a block of texts: for each length the hash of the phrase that starts at each word."""

    def __init__(self, texts: pa.Array, langs: np.ndarray):
        self.data, bounds = text_bytes(texts)
        gap, edge = _ENDS_WORD[self.data], np.zeros(len(self.data) + 1, bool)
        edge[bounds] = True
        first, last = ~gap, ~gap
        first[1:] &= gap[:-1] | edge[1:-1]
        last[:-1] &= gap[1:] | edge[1:-1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.text = np.searchsorted(bounds, self.starts, side="right") - 1
        piece = np.cumsum(_ENDS_PIECE[self.data])[self.starts] + self.text
        words = mix(spans_hash(self.data, self.starts, self.ends) ^ langs[self.text])
        self.keys = {1: words}
        self.whole = {1: np.ones(len(words), bool)}  # whether the phrase lies within one piece
        for n in range(2, MOST_WORDS + 1):
            shorter = self.keys[n - 1]
            self.keys[n] = mix(shorter[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[n - 1:])
            self.whole[n] = piece[:len(piece) - n + 1] == piece[n - 1:]

    def active(self, n: int, reached: dict[int, np.ndarray]) -> np.ndarray:
        """Phrases of ``n`` words within one piece both of whose parts have reached the threshold."""
        if n == 1:
            return self.whole[1]
        parts = self.may_reach(n - 1, reached)
        return self.whole[n] & parts[:-1] & parts[1:]

    def may_reach(self, n: int, reached: dict[int, np.ndarray]) -> np.ndarray:
        """Phrases of ``n`` words whose place, the first bits of their code, has its bit set."""
        places = (self.keys[n] >> np.uint64(65 - (8 * len(reached[n])).bit_length())).astype(np.int64)
        return (reached[n][places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1 == 1

    @cached_property
    def _spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """All words in lower case with one space after each, and where each begins (with the end last)."""
        lengths = self.ends - self.starts + 1
        begins = np.concatenate([[0], np.cumsum(lengths)])
        text = _LOWER[np.append(self.data, np.uint8(0x20))[spread(self.starts, lengths)]]
        text[begins[1:] - 1] = 0x20
        return text, begins

    def words_of(self, at: np.ndarray, n: int) -> pa.Array:
        """The phrases of ``n`` words that start at the words ``at``."""
        text, begins = self._spaced
        lengths = begins[at + n] - 1 - begins[at]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        chosen = text[spread(begins[at], lengths)]
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(chosen)).cast(pa.string())


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Phrases, pa.Array]]:
    for batch in batches:
        langs, start = batch.column(1).to_numpy().astype(np.uint64), 0
        for texts in blocks(batch.column(2), TEXT_BYTES):
            if len(texts):
                yield _Phrases(texts, langs[start:start + len(texts)]), batch.column(0).slice(start, len(texts))
            start += len(texts)


_COUNTERS = pa.schema([("n", pa.int32()), ("block", pa.int32()), ("codes", pa.binary()), ("times", pa.binary()), ("reached", pa.binary())])
_SCHEMA = "n int, block int, codes binary, times binary, reached binary"


def _add_up(codes: list[np.ndarray], times: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Each code once, in order, with the sum of its times up to ``least``."""
    both = np.sort(np.concatenate(codes).astype(np.uint64) << np.uint64(8) | np.concatenate(times))
    own = both >> np.uint64(8)
    first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
    return own[first].astype(np.uint32), np.minimum(np.add.reduceat(both & np.uint64(255), first), least).astype(np.uint8)


def _scan(docs: DataFrame, totals: DataFrame | None, reached: dict, before: dict, lengths: list[int], least: int) -> DataFrame:
    """The counts ``totals`` after one more scan, with a bit for each place where a phrase has reached ``least``.

    Counted are phrases of the given ``lengths`` that are active now and were not when this shard was
    last scanned.  Phrases that have reached ``least`` are not counted on.  ``reached`` and ``before``
    (empty in the first cycle) hold a broadcast for each length; tasks only load those they look up.
    """
    size, blocks_of = BLOCK, {n: SLOTS[n] // BLOCK for n in lengths}
    reached, before = ({n: own for n, own in bits.items() if n + 1 in lengths} for bits in (reached, before))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {n: [] for n in lengths}
        now, then = ({n: own.value for n, own in bits.items()} for bits in (reached, before))

        def summed(n: int) -> pa.RecordBatch:
            codes = np.concatenate(held[n])
            held[n] = []
            codes.sort()
            first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])[:len(codes)])
            codes, times = codes[first], np.diff(first, append=len(codes))
            cuts = np.searchsorted(codes, np.arange(blocks_of[n] + 1, dtype=np.uint64) << np.uint64(32))
            codes, times = codes.astype(np.uint32), np.minimum(times, least).astype(np.uint8)
            return pa.RecordBatch.from_pylist([
                {"n": n, "block": k, "codes": codes[a:b].tobytes(), "times": times[a:b].tobytes()}
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a], _COUNTERS)

        for phrases, _ in _texts(batches):
            for n in lengths:
                chosen = phrases.active(n, now)
                if then:
                    chosen &= ~phrases.active(n, then)
                held[n].append(phrases.keys[n][chosen] >> np.uint64(33 - blocks_of[n].bit_length()))
                if sum(map(len, held[n])) >= MOST_HELD:
                    yield summed(n)
        for n in lengths:
            if held[n]:
                yield summed(n)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], tuple[list[np.ndarray], list[np.ndarray]]] = {}
        for batch in batches:
            for n, k, codes, times in zip(*(c.to_pylist() for c in batch.columns[:4])):
                own = sums.setdefault((n, k), ([], []))
                own[0].append(np.frombuffer(codes, np.uint32)), own[1].append(np.frombuffer(times, np.uint8))
        for n, k in list(sums):
            codes, times = _add_up(*sums.pop((n, k)), least)
            enough, bits = times >= least, np.zeros(size, bool)
            bits[codes[enough] >> np.uint32(33 - size.bit_length())] = True
            row = {"n": n, "block": k, "codes": codes[~enough].tobytes(), "times": times[~enough].tobytes(), "reached": np.packbits(bits).tobytes()}
            yield pa.RecordBatch.from_pylist([row], _COUNTERS)

    found = docs.mapInArrow(count, _SCHEMA)
    found = found if totals is None else found.unionByName(totals.filter(F.col("n").isin(lengths) & (F.length("codes") > 0)))
    return stored(found.repartition("n", "block").mapInArrow(add, _SCHEMA), "phrase-counters")


def _reached(docs: DataFrame, least: int, shards: int):
    """For each length a bit per place: whether its phrases may have ``least`` occurrences.

    A phrase can start once its parts have, at the latest after their own full cycle, so phrases of
    ``n`` words are done after ``n`` cycles.  Counts stay in the shared folder; the driver only gets
    the bits, 24 MB in all.
    """
    least = min(least, 255)  # counts are kept in one byte
    context = docs.sparkSession.sparkContext
    bits = {n: np.zeros(size // 8, np.uint8) for n, size in SLOTS.items()}
    history, changed, totals = [{}], list(bits), None
    for step in range(MOST_WORDS * shards):
        history.append(history[-1] | {n: context.broadcast(bits[n]) for n in changed if n < MOST_WORDS})
        before = history[-1 - shards] if step >= shards else {}
        shard = docs.filter(F.pmod(F.xxhash64("text"), F.lit(shards)) == step % shards)
        # No phrase can start before a scan has found frequent parts of it.
        lengths = [n for n in bits if n - 1 <= step < n * shards]
        totals = _scan(shard, totals, history[-1], before, lengths, least)
        for batch in totals.select("n", "block", "reached").toArrow().to_batches():
            for n, k, own in zip(*(c.to_pylist() for c in batch.columns)):
                bits[n][k * BLOCK // 8:(k + 1) * BLOCK // 8] |= np.frombuffer(own, np.uint8)
        changed = lengths
        for n, own in before.items():
            if own is not history[-shards][n]:
                own.unpersist()
    return context.broadcast(bits)


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, shards: int = SHARDS) -> DataFrame:
    """``lang, phrase, n`` of every phrase of one to three words with at least ``least`` occurrences.

    The empty phrase stands for all word occurrences of the language.  Counts are exact: what the
    scans let through is counted again by its words.
    """
    docs = docs.select("lang", F.xxhash64("lang").alias("lang_hash"), "text")
    reached = _reached(docs, least, shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases, langs in _texts(batches):
            words = np.bincount(phrases.text, minlength=len(langs))
            yield pa.RecordBatch.from_arrays([langs, pa.array([""] * len(langs)), pa.array(words)], ["lang", "phrase", "n"])
            for n in SLOTS:
                at = np.flatnonzero(phrases.active(n, reached.value) & phrases.may_reach(n, reached.value))
                _, first, times = np.unique(phrases.keys[n][at], return_index=True, return_counts=True)
                at = at[first]
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(phrases.text[at])), phrases.words_of(at, n), pa.array(times)],
                                                 ["lang", "phrase", "n"])

    counts = docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.filter((F.col("n") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of two or three words of each language that occur together more than apart.

    Returns ``lang, rank, phrase, a, l, r, n, score``.  A phrase with ``a`` occurrences is cut where
    ``a * a / (l * r)`` is lowest, ``l`` and ``r`` being the occurrences of the two parts; the score is
    that value in millionths.  Phrases that mostly occur inside a longer one are left out.  Words are
    compared with A-Z in lower case, and no phrase crosses a punctuation mark or a line end.  Null
    texts count as empty, a null language as ``und``; repeated rows count as often as they occur.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = stored(phrase_counts(docs, least, shards), "phrase-counts")
    words = F.split("phrase", " ")
    longer = counts.withColumn("words", words).filter(F.size("words") > 1)

    # Only phrases of two words can lie inside longer ones.
    inner = longer.filter(F.size("words") == MOST_WORDS).select(
        "lang", F.explode(F.array(*[F.array_join(F.slice("words", k, 2), " ") for k in (1, 2)])).alias("phrase"), "n")
    inner = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = longer.join(inner, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < CONTAINED_PCT * F.col("n"))).withColumnRenamed("n", "a")

    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.withColumnsRenamed({"phrase": side, "n": name}), ["lang", side])
    a, l, r = (F.col(c).cast("decimal(14,0)") for c in "alr")  # room for 10^14 words in exact products
    cuts = cuts.withColumn("score", F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), l * r))
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    total = counts.filter("phrase = ''").select("lang", "n")
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
