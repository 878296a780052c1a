"""Token counts without tokenizing: a vocabulary compiled into a finite-state transducer.

Reading a piece of text byte by byte, the transducer says after each byte how many tokens more
(or fewer) the part read so far takes.  A state holds what later tokens can still depend on: the
places where a longer token could have begun, and the last token before each.  The next token
after such a place is the one that byte-pair merging keeps apart from the token before it, so
the counts equal those of the full encoding.  States are compiled when a text first reaches them
and then shared by all texts; all distinct pieces are walked through at the same time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.vocabulary import Vocabulary
from salesmart.llm.words import blocks, exact_hash, text_bytes

#: Compiled states kept at a time; beyond that the transducer starts anew, which bounds its memory.
STATES = 200_000


class CountingTransducer:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.ranks = {(a, b): (rank, new) for rank, (a, b, new) in enumerate(vocabulary.merges.tolist())}
        #: Prefix tree of all tokens: children by byte, and the token that ends at a node.
        self.children: list[dict[int, int]] = [{}]
        self.token = [-1]
        for i, text in enumerate(vocabulary.tokens):
            if i in vocabulary.special.values():
                continue
            node = 0
            for byte in text:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token.append(-1)
                node = self.children[node][byte]
            self.token[node] = i
        self.restart()

    def restart(self) -> None:
        start = ((0, -1, 0),)  # tree node, token before it, tokens since; -1: the piece begins here
        self.ids, self.states = {start: 0}, [start]
        #: Transitions sorted by state * 256 + byte: the next state and the tokens emitted.
        self.keys = np.array([1 << 62])
        self.next, self.more = np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.apart: dict[tuple[int, int], bool] = {}

    def merged(self, ids: list[int]) -> list[int]:
        """Byte-pair merging of a few tokens' bytes."""
        while len(ids) > 1:
            best = min((self.ranks.get(pair, (1 << 60, -1)) for pair in zip(ids, ids[1:])))
            if best[1] < 0:
                break
            out, i = [], 0
            while i < len(ids):
                if i + 1 < len(ids) and self.ranks.get((ids[i], ids[i + 1])) == best:
                    out.append(best[1])
                    i += 2
                else:
                    out.append(ids[i])
                    i += 1
            ids = out
        return ids

    def stay_apart(self, first: int, second: int) -> bool:
        """Whether merging the bytes of both tokens gives just these two."""
        key = (first, second)
        if key not in self.apart:
            tokens = self.vocabulary.tokens
            text = (tokens[first] if first >= 0 else b"") + tokens[second]
            self.apart[key] = self.merged([int(self.vocabulary.byte_ids[b]) for b in text]) == [t for t in key if t >= 0]
        return self.apart[key]

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The state after ``byte`` and the number of tokens that this emits."""
        places, last = [], None
        for node, before, since in self.states[state]:  # the longest open token first
            child = self.children[node].get(byte)
            if child is None:
                continue
            token = self.token[child]
            if last is None and token >= 0 and self.stay_apart(before, token):
                last, more = token, 1 - since
            if self.children[child]:
                places.append((child, before, since))
        new = (*((child, before, since + more) for child, before, since in places), (0, last, 0))
        if new not in self.ids:
            self.ids[new] = len(self.states)
            self.states.append(new)
        return self.ids[new], more

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of tokens of each piece."""
        if len(self.states) > STATES:
            self.restart()
        order = np.argsort(starts - ends, kind="stable")  # long ones first, so those still open are in front
        begins, lengths = starts[order], (ends - starts)[order]
        state, total = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        still = np.searchsorted(-lengths, -np.arange(int(lengths[0]) if len(order) else 0), "left")
        for i, n in enumerate(still.tolist()):
            key = state[:n] * 256 + data[begins[:n] + i]
            at = np.searchsorted(self.keys, key)
            missing = np.unique(key[self.keys[at] != key])
            if len(missing):
                found = np.array([self.compile(k >> 8, k & 255) for k in missing.tolist()])
                to = np.searchsorted(self.keys, missing)
                self.keys = np.insert(self.keys, to, missing)
                self.next, self.more = np.insert(self.next, to, found[:, 0]), np.insert(self.more, to, found[:, 1])
                at = np.searchsorted(self.keys, key)
            total[:n] += self.more[at]
            state[:n] = self.next[at]
        out = np.empty_like(total)
        out[order] = total
        return out


class _Counter:
    """Counts of whole columns; each Python worker compiles its own transducer once."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.transducer = vocabulary, None

    def __getstate__(self):
        return {"vocabulary": self.vocabulary, "transducer": None}

    def count(self, column: pa.Array) -> np.ndarray:
        self.transducer = self.transducer or CountingTransducer(self.vocabulary)
        data, bounds = text_bytes(column)
        starts, firsts, special = self.vocabulary.pieces(data, bounds)
        starts, ends = starts[:-1], starts[1:]
        _, at, which = np.unique(exact_hash(data, starts, ends), return_index=True, return_inverse=True)
        counts = self.transducer.count(data, starts[at], ends[at])[which]
        counts[special >= 0] = 1
        total = np.append(0, np.cumsum(counts))
        return total[firsts[1:]] - total[firsts[:-1]]


def token_count(path: str, text: str = "text") -> Column:
    """Number of tokens of a text column in the vocabulary of the tokenizer file ``path``.

    Equals the length of the full encoding without added tokens; 0 for null and empty texts.
    Special tokens written in a text count as one token each.
    """
    shared = SparkSession.active().sparkContext.broadcast(_Counter(Vocabulary.read(path)))

    @F.arrow_udf("long")
    def run(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, np.int64), *(shared.value.count(part) for part in blocks(column))]))

    return run(text)
