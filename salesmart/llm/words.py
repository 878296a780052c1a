"""Words of whole Arrow columns as 64-bit hashes, computed on the raw UTF-8 bytes with numpy.

A word is a run of bytes other than space and 0x09-0x0D, with A-Z lower-cased.  Nulls count
as empty texts.  Two different words get the same hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in blocks of about this many bytes, which bounds the arrays below.
BLOCK_BYTES = 4 << 20
SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)
_BYTE_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_EXACT_VALUE = np.random.default_rng(5).integers(1, 2**63, 256).astype(np.uint64)
_POSITION = np.random.default_rng(11).integers(1, 2**63, SHINGLE_WORDS).astype(np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE), np.full(size, _INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes ``start, start + 1, ...`` of all ranges, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each text begins (with the end last)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Slices of a text column of about ``size`` bytes each, or of one longer text alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield column.slice(start, stop - start)
        start = stop


def exact_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Like ``spans_hash``, with A-Z and a-z told apart."""
    return spans_hash(data, starts, ends, _EXACT_VALUE)


def spans_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, value: np.ndarray = _BYTE_VALUE) -> np.ndarray:
    """A 64-bit hash of each byte span, from one running sum over all bytes; A-Z count as a-z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    size = 1 << max(16, int(len(data)).bit_length())
    up, down = _powers(size)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value[data] * up[:len(data)], out=running[1:])
    return mix((running[ends] - running[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins and ends, and the number of each text's first word (with the end last)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    space = _IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    first, last = ~space, ~space
    first[1:] &= space[:-1] | edge[1:-1]
    last[:-1] &= space[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and the number of each text's first word (with the end last)."""
    starts, ends, firsts = word_spans(data, bounds)
    return spans_hash(data, starts, ends), firsts


def shingles(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct five-word shingles of each text, sorted, and where each text's begin.

    A text of one to four words has its whole word sequence as its one shingle.
    """
    lengths = np.diff(bounds)
    counts = np.where(lengths >= SHINGLE_WORDS, lengths - SHINGLE_WORDS + 1, np.minimum(lengths, 1))
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + bounds[:-1][text]
    padded, end = np.append(words, np.zeros(SHINGLE_WORDS, np.uint64)), bounds[1:][text]
    total = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE_WORDS):
        total += np.where(at + k < end, padded[at + k] * _POSITION[k], np.uint64(0))
    total = mix(total)
    order = np.argsort(total)
    order = order[np.argsort(text[order].astype(np.min_scalar_type(len(counts))), kind="stable")]
    total, text = total[order], text[order]
    fresh = np.ones(len(total), bool)
    fresh[1:] = (total[1:] != total[:-1]) | (text[1:] != text[:-1])
    return total[fresh], np.searchsorted(text[fresh], np.arange(len(counts) + 1))
