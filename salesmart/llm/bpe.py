"""Byte-pair encoding and decoding of whole partitions through an index of pair occurrences.

All distinct pieces of a partition's texts are encoded together.  An index maps each pair of
neighbouring tokens that can merge to all its positions.  The pairs are merged in the order of
their ranks, each everywhere at once, and only the lists of the pairs that arise next to a merge
are extended.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.llm.vocabulary import Vocabulary
from salesmart.llm.words import blocks, exact_hash, spread, text_bytes

#: Text whose distinct pieces are encoded together.
GROUP_BYTES = 48 << 20


class PairEncoder:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        merges = vocabulary.merges
        self.left, self.right, self.made = merges[:, 0], merges[:, 1], merges[:, 2]
        codes = merges[:, 0] << 32 | merges[:, 1]
        self.order = np.argsort(codes)
        self.codes = np.append(codes[self.order], 1 << 62)
        self.token_starts = np.append(0, np.cumsum([len(t) for t in vocabulary.tokens]))
        self.token_bytes = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1 if it never merges."""
        code = left << 32 | right
        at = np.searchsorted(self.codes, code)
        found = (self.codes[at] == code) & (left >= 0) & (right >= 0)
        return np.where(found, self.order[np.minimum(at, len(self.order) - 1)], -1)

    def encode(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all pieces, whose bytes follow one another, and each piece's number of tokens."""
        if not len(lengths):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # An empty place before each piece keeps neighbours of different pieces apart.
        firsts = np.cumsum(lengths + 1) - lengths - 1
        places = spread(firsts + 1, lengths)
        ids = np.full(len(data) + len(lengths) + 1, -1, np.int64)
        ids[places] = self.vocabulary.byte_ids[data]
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        after[-1] = len(ids) - 1
        occurrences: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def index(at: np.ndarray) -> None:
            rank = self.ranks(ids[at], ids[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            for first, part in zip(rank[np.append(0, cuts)].tolist() if len(rank) else [], np.split(at, cuts)):
                if first not in occurrences:
                    occurrences[first] = []
                    heapq.heappush(queue, first)
                occurrences[first].append(part)

        index(places)
        while queue:
            rank = heapq.heappop(queue)
            at = np.unique(np.concatenate(occurrences.pop(rank)))
            at = at[(ids[at] == self.left[rank]) & (ids[after[at]] == self.right[rank])]
            if self.left[rank] == self.right[rank] and len(at) > 1:
                # Of overlapping pairs in a run the first, third, ... merge.
                fresh = np.append(True, after[at[:-1]] != at[1:])
                run = np.flatnonzero(fresh)
                place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
                at = at[place % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            ids[at], ids[gone] = self.made[rank], -2
            after[at] = after[gone]
            before[after[at]] = at
            index(np.concatenate([at, before[at]]))
        kept = ids >= 0
        return ids[kept], np.add.reduceat(kept.astype(np.int64), firsts)

    def encode_texts(self, columns: list[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each column the token ids of its texts, and where each text's ids begin (with the end last)."""
        seen, texts, new = np.zeros(0, np.uint64), [], []
        for column in columns:
            data, bounds = text_bytes(column)
            starts, firsts, special = self.vocabulary.pieces(data, bounds)
            pieces = exact_hash(data, starts[:-1], starts[1:])
            unique, at = np.unique(pieces, return_index=True)
            fresh = ~np.isin(unique, seen, assume_unique=True)
            at, lengths = at[fresh], starts[1:][at[fresh]] - starts[:-1][at[fresh]]
            new.append((unique[fresh], data[spread(starts[:-1][at], lengths)], lengths))
            seen = np.union1d(seen, unique)
            texts.append((pieces, firsts, special))
        hashes, data, lengths = (np.concatenate(x) for x in zip(*new))
        ids, counts = self.encode(data, lengths)
        order = np.argsort(hashes)
        hashes, begins, counts = hashes[order], (np.cumsum(counts) - counts)[order], counts[order]
        for pieces, firsts, special in texts:
            which = np.searchsorted(hashes, pieces)
            sizes, froms = counts[which], begins[which]
            known = np.flatnonzero(special >= 0)
            sizes[known] = 1
            out = ids[spread(froms, sizes)]
            ends = np.append(0, np.cumsum(sizes))
            out[ends[known]] = special[known]
            yield out.astype(np.uint32), ends[firsts]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        starts = self.token_starts[ids]
        return self.token_bytes[spread(starts, self.token_starts[ids.astype(np.int64) + 1] - starts)].tobytes().decode("utf-8", "replace")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    group, size = [], 0
    for batch in batches:
        group.append(batch)
        size += batch.column("text").nbytes
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def _encoder(docs: DataFrame, path: str):
    return docs.sparkSession.sparkContext.broadcast(PairEncoder(Vocabulary.read(path)))


def _encoded(encoder: PairEncoder, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """``doc_id``, all token ids, and where each text's ids begin (with the end last), by block of rows."""
    for group in _groups(batches):
        columns = [part for batch in group for part in blocks(batch.column("text"))]
        doc_ids, done = pa.concat_arrays([batch.column("doc_id") for batch in group]), 0
        for ids, bounds in encoder.encode_texts(columns):
            yield doc_ids.slice(done, len(bounds) - 1), ids, bounds
            done += len(bounds) - 1


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, token_ids`` of ``docs`` (``doc_id, text``) with the tokenizer file ``path``.

    Null texts count as empty, and an empty text has no tokens.  Special tokens written in a
    text are encoded as such; none are added.
    """
    shared = _encoder(docs, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, bounds in _encoded(shared.value, batches):
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([doc_ids, lists], ["doc_id", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, token_ids array<int>")


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Encode every text, decode its ids, and describe both by their SHA-256 digests.

    Returns ``doc_id, n_tokens, ids_sha256`` (ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256`` (the decoded text in UTF-8).
    """
    shared = _encoder(docs, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for doc_ids, ids, bounds in _encoded(encoder, batches):
            texts = [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(np.diff(bounds)),
                 pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in texts], pa.string()),
                 pa.array([hashlib.sha256(encoder.decode(x).encode("utf-8")).hexdigest() for x in texts], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
