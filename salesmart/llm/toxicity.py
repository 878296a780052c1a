"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary texts.

The models spell words letter by letter: each byte is predicted from the five before it in its
word, by the counts of the class.  What these do not know is left to one backoff that both
classes share: in how many different contexts the shorter sequence occurs in all documents,
labelled or not.  So a rare expression costs both models the same, while an insult gives itself
away by its stem even in a form that never occurred in training.

An expression counts for a text by how much its log-likelihood ratio exceeds ``MARGIN``; their
sum by the number of words, put through a logistic curve fitted on texts that the counts have
not seen, is the score.

Every letter sequence seen ``LEAST_COUNT`` times in training has its own ratio, however large the
training set is.  Since a word's ratio is the sum over its letters, even a sequence with a small
ratio can lift a word over the margin, so none is left out.  Models of up to ``MODEL_ENTRIES``
entries are held in memory by every task; larger ones stay tables that the words are joined with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.storage import free_name, stored
from salesmart.llm.words import blocks, mix, spans_hash, spread, text_bytes, word_hashes, word_spans

#: About this many labelled texts are used at most, chosen by a hash of their id.  Bounds the broadcast of labels.
TRAINING_ROWS = 500_000
#: Known sequences and contexts held in memory at most, at about 30 bytes each; more are joined.
MODEL_ENTRIES = 5_000_000
#: Sequences seen less often than this are always left to the backoff.
LEAST_COUNT = 10
#: A sequence is a byte and those before it in its word.
SEQUENCE = 6
DISCOUNT = 0.75
MARGIN = 3.0
#: One in so many training texts fits the logistic curve instead of the counts.
CALIBRATION_PART = 5
#: Texts with this label count for no class, only for the shared backoff.
UNLABELLED = -1

_WORD_START, _WORD_END, _CONTEXT = np.uint64(0x9FB21C651E98DF25), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(5)


def letter_sequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the sequences of up to ``length`` bytes ending at each byte of the words, and of
    the same without their last byte.  Each word has one more, which ends with the word's end."""
    sizes = ends - starts + 1
    word = np.repeat(np.arange(len(starts)), sizes)
    at = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[word]
    first = np.maximum(starts[word], at - length + 1)
    begins = np.where(first == starts[word], _WORD_START, np.uint64(0))
    stops = np.where(at == ends[word], _WORD_END, np.uint64(0))
    context = spans_hash(data, first, at) + begins
    return mix(spans_hash(data, first, np.minimum(at + 1, ends[word])) + begins + stops), mix(context + _CONTEXT)


class Table:
    """A number by 64-bit hash: sorted hashes, and where those with the same leading bits begin."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.uint64(2**64 - 1))
        self.values = np.append(values[order], 0).astype(np.float32)
        bits = len(self.keys).bit_length()
        self.shift = np.uint64(64 - bits)
        self.firsts = np.searchsorted(self.keys, np.arange(2**bits, dtype=np.uint64) << self.shift)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of ``keys`` and whether each is there."""
        at = self.firsts[keys >> self.shift]
        short = np.flatnonzero(self.keys[at] < keys)
        while len(short):
            at[short] += 1
            short = short[self.keys[at[short]] < keys[short]]
        return self.values[at], self.keys[at] == keys


@dataclass
class ClassModels:
    """Log-likelihood ratios, toxic against ordinary: of known sequences, and of the backoff after a context."""

    sequences: Table
    contexts: Table
    slope: float = 0.0
    offset: float = 0.0

    def evidence(self, column: pa.Array) -> np.ndarray:
        """Sum of the ratios beyond the margin by number of words; 0 for texts without words."""
        data, bounds = text_bytes(column)
        starts, ends, firsts = word_spans(data, bounds)
        if not len(starts):
            return np.zeros(len(column))
        _, at, which = np.unique(spans_hash(data, starts, ends), return_index=True, return_inverse=True)
        starts, ends = starts[at], ends[at]
        sequence, context = letter_sequences(data, starts, ends, SEQUENCE)
        ratio, known = self.sequences.find(sequence)
        unknown = np.flatnonzero(~known)
        after, there = self.contexts.find(context[unknown])
        ratio[unknown] = np.where(there, after, 0)
        ratio = np.add.reduceat(ratio.astype(float), np.cumsum(ends - starts + 1) - (ends - starts + 1))
        gain = np.append(0, np.cumsum(np.maximum(ratio - MARGIN, 0)[which]))
        return (gain[firsts[1:]] - gain[firsts[:-1]]) / np.maximum(np.diff(firsts), 1)

    def all_evidence(self, column: pa.Array) -> np.ndarray:
        return np.concatenate([np.zeros(0), *(self.evidence(part) for part in blocks(column))])


@dataclass
class StoredModels:
    """The same ratios as tables (``sequence, ratio`` and ``context, after``), for models too large for memory."""

    sequences: DataFrame
    contexts: DataFrame
    slope: float = 0.0
    offset: float = 0.0

    def word_gains(self, texts: DataFrame) -> DataFrame:
        """``word, gain``: by how much the words of ``texts`` exceed the margin, of those that do."""
        ratio = F.coalesce("ratio", "after", F.lit(0.0)).cast("double")
        return (texts.select("text").mapInArrow(_vocabulary, "word long, spelled string").dropDuplicates(["word"])
                .mapInArrow(_spell, "word long, sequence long, context long")
                .join(self.sequences, "sequence", "left").join(self.contexts, "context", "left")
                .groupBy("word").agg((F.sum(ratio) - MARGIN).alias("gain")).filter("gain > 0"))

    def with_evidence(self, df: DataFrame, text: str, name: str) -> DataFrame:
        """``df`` with the evidence of each text, which is looked up by the text's digest."""
        texts = df.select(F.md5(text).alias("digest"), F.col(text).alias("text"))
        found = (texts.mapInArrow(_text_words, "digest string, word long, share double")
                 .join(self.word_gains(texts), "word").dropDuplicates(["digest", "word"])
                 .groupBy("digest").agg(F.sum(F.col("gain") * F.col("share")).alias("evidence")))
        digest, evidence = free_name(df, "_digest"), free_name(df, "_evidence")
        found = stored(found, "toxicity-evidence").select(F.col("digest").alias(digest), F.col("evidence").alias(evidence))
        return (df.withColumn(digest, F.md5(text)).join(found, digest, "left")
                .withColumn(name, F.coalesce(evidence, F.lit(0.0))).drop(digest, evidence))


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch.column("text")):
            data, bounds = text_bytes(part)
            starts, ends, _ = word_spans(data, bounds)
            word, at = np.unique(spans_hash(data, starts, ends), return_index=True)
            sizes = (ends - starts)[at]
            offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
            spelled = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data[spread(starts[at], sizes)])])
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), spelled], ["word", "spelled"])


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word, done = batch.column("word").to_numpy(), 0
        for part in blocks(batch.column("spelled")):
            data, bounds = text_bytes(part)
            letters = letter_sequences(data, bounds[:-1], bounds[1:], SEQUENCE)
            of = np.repeat(word[done:done + len(part)], np.diff(bounds) + 1)
            done += len(part)
            yield pa.RecordBatch.from_arrays([pa.array(of), *(pa.array(x.view(np.int64)) for x in letters)], ["word", "sequence", "context"])


def _text_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each text and their share of its words."""
    for batch in batches:
        done = 0
        for part in blocks(batch.column("text")):
            words, firsts = word_hashes(*text_bytes(part))
            sizes = np.diff(firsts)
            word, which = np.unique(words, return_inverse=True)
            pair, times = np.unique(np.repeat(np.arange(len(part)), sizes) * len(word) + which, return_counts=True)
            text, at = np.divmod(pair, max(len(word), 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest").slice(done, len(part)).take(pa.array(text)), pa.array(word[at].view(np.int64)), pa.array(times / sizes[text])],
                ["digest", "word", "share"])
            done += len(part)


def _feature(evidence: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(evidence, 0) + 1e-3)


def _count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic, done = batch.column("toxic").to_numpy(zero_copy_only=False), 0
        for part in blocks(batch.column("text")):
            data, bounds = text_bytes(part)
            starts, ends, firsts = word_spans(data, bounds)
            label = np.repeat(toxic[done:done + len(part)], np.diff(firsts))
            done += len(part)
            _, at, which = np.unique(spans_hash(data, starts, ends), return_index=True, return_inverse=True)
            starts, ends = starts[at], ends[at]
            word = np.repeat(np.arange(len(at)), ends - starts + 1)
            sequence, context = letter_sequences(data, starts, ends, SEQUENCE)
            shorter, its_context = letter_sequences(data, starts, ends, SEQUENCE - 1)
            _, one, of = np.unique(sequence, return_index=True, return_inverse=True)
            counts = [np.bincount(of, np.bincount(which[label == c], minlength=len(at))[word], len(one)) for c in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x[one].view(np.int64)) for x in (sequence, context, shorter, its_context)),
                 *(pa.array(x.astype(np.int64)) for x in counts)],
                ["sequence", "context", "shorter", "its_context", "n0", "n1"])


def _columns(df: DataFrame) -> dict[str, np.ndarray]:
    return {name: column.to_numpy() for name, column in zip(df.columns, df.toArrow().columns)}


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic curve, by Newton's method."""
    rows, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        step = rows.T @ (y - p) - 0.1 * weights
        weights = weights + np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2), step)
    return float(weights[0]), float(weights[1])


def _ratios(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``sequence, ratio`` of the sequences seen often enough and ``context, after`` of their contexts."""
    often = F.col("n0") + F.col("n1") >= LEAST_COUNT

    def own(n: str) -> Column:
        return F.greatest(F.col(n) - DISCOUNT, F.lit(0.0))

    def rest(n: str, of: str) -> Column:
        return F.greatest(1 - F.sum(F.when(often, own(n))) / F.greatest(F.sum(n), F.lit(1)), F.lit(1e-6)).alias(of)

    contexts = stored(
        found.groupBy("context").agg(F.sum("n0").alias("of0"), F.sum("n1").alias("of1"), rest("n0", "rest0"), rest("n1", "rest1"),
                                     F.max(often).alias("known")).filter("known"), "toxicity-contexts")
    shared = F.greatest(F.col("before") - DISCOUNT, F.lit(0.0)) / F.col("of_before") + 0.02
    chance = [own(f"n{c}") / F.greatest(f"of{c}", F.lit(1)) + F.col(f"rest{c}") * shared for c in (0, 1)]
    sequences = stored(
        found.filter(often).join(contexts, "context")
        .join(found.groupBy("shorter").agg(F.count("*").alias("before")), "shorter")
        .join(found.groupBy("its_context").agg(F.count("*").alias("of_before")), "its_context")
        .select("sequence", F.log(chance[1] / chance[0]).cast("float").alias("ratio")), "toxicity-ratios")
    return sequences, contexts.select("context", F.log(F.col("rest1") / F.col("rest0")).cast("float").alias("after"))


def fit(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS,
        entries: int = MODEL_ENTRIES) -> ClassModels | StoredModels:
    """Both models from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic`` 0 or 1).

    Null labels and labels of unknown documents are ignored; a document labelled both ways is
    toxic.  Without texts of both classes every text scores the share of toxic labels.  Models of
    more than ``entries`` entries stay tables; the scores are the same.
    """
    labels = labels.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, training_rows / max(1, labels.count()))
    labels = labels.filter(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id", "left")
    calibration = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(CALIBRATION_PART)) == 0
    counted = F.coalesce(F.when(~calibration, F.col("toxic")), F.lit(UNLABELLED))
    found = stored(
        texts.select("text", counted.alias("toxic"))
        .mapInArrow(_count_sequences, "sequence long, context long, shorter long, its_context long, n0 long, n1 long")
        .groupBy("sequence", "context", "shorter", "its_context").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")),
        "toxicity-sequences")
    n0, n1 = found.agg(F.sum("n0"), F.sum("n1")).first()
    models = ClassModels(Table(np.zeros(0, np.uint64), np.zeros(0)), Table(np.zeros(0, np.uint64), np.zeros(0)))
    if n0 and n1:
        sequences, contexts = _ratios(found)
        if sequences.count() + contexts.count() > entries:
            models = StoredModels(sequences, contexts)
        else:
            models = ClassModels(*(Table(keys.view(np.uint64), values) for keys, values in
                                   (_columns(df).values() for df in (sequences, contexts))))
    rows = _columns(_with_evidence(texts.filter(calibration & F.col("toxic").isNotNull()), models, "text", "x").select("x", "toxic"))
    if n0 and n1 and len(set(rows["toxic"].tolist())) == 2:
        models.slope, models.offset = _logistic(_feature(rows["x"]), rows["toxic"])
    else:
        toxic = labels.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
        models.offset = float(np.log((toxic + 1e-6) / (1 - toxic + 1e-6)))
    return models


def _evidence(models: ClassModels, text: str) -> Column:
    shared = SparkSession.active().sparkContext.broadcast(models)
    return F.arrow_udf(lambda column: pa.array(shared.value.all_evidence(column)), "double")(text)


def _with_evidence(df: DataFrame, models: ClassModels | StoredModels, text: str, name: str) -> DataFrame:
    if isinstance(models, StoredModels):
        return models.with_evidence(df, text, name)
    return df.withColumn(name, _evidence(models, text))


def _curve(models: ClassModels | StoredModels, evidence: Column) -> Column:
    feature = F.log(F.greatest(evidence, F.lit(0.0)) + 1e-3)
    return 1 / (1 + F.exp(-models.slope * feature - models.offset))


def score(models: ClassModels, text: str = "text") -> Column:
    """Toxicity from 0 to 1 of a text column, by models held in memory; see ``with_score`` for all models.

    A null or empty text gets the score of one without any evidence.
    """
    return _curve(models, _evidence(models, text))


def with_score(df: DataFrame, models: ClassModels | StoredModels, text: str = "text", name: str = "score") -> DataFrame:
    """``df`` with the toxicity of its texts as column ``name``, by models of any size.

    A column of that name is replaced; all others stay as they are.
    """
    scored = _with_evidence(df, models, text, name)
    return scored.withColumn(name, _curve(models, F.col(name)))
