"""Byte-level BPE vocabularies and the split of texts into the pieces that merges never cross."""

from __future__ import annotations

import json
import unicodedata
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np

# Kinds of characters, told apart with a look at what follows.
LETTER, NUMBER, OTHER, LAST_SPACE, LAST_BLANK, BLANK, SHORT, LONG = range(8)
# States after a character: nothing open, in a run of letters, numbers or others, after a space that
# joins the next run, in a run of blanks, and with one or two letters to go in a contraction.
FRESH, LETTERS, NUMBERS, OTHERS, SPACE, BLANKS, ONE_LEFT, TWO_LEFT = range(8)
#: Characters walked through one after another; all chunks of a text are walked at the same time.
CHUNK = 256


def _transducer() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a piece begins before the character, by (first of its text, kind, state)."""
    after, begins = np.zeros((2, 8, 8), np.uint8), np.ones((2, 8, 8), bool)
    for kind, run in ((LETTER, LETTERS), (NUMBER, NUMBERS), (OTHER, OTHERS)):
        after[:, kind] = run
        begins[:, kind, [run, SPACE]] = False
    after[:, LETTER, TWO_LEFT], after[:, LETTER, ONE_LEFT] = ONE_LEFT, FRESH
    begins[:, LETTER, [TWO_LEFT, ONE_LEFT]] = False
    for kind, left in ((SHORT, ONE_LEFT), (LONG, TWO_LEFT)):
        after[:, kind] = left
        after[:, kind, [OTHERS, SPACE]], begins[:, kind, [OTHERS, SPACE]] = OTHERS, False
    after[:, LAST_SPACE], after[:, LAST_BLANK], after[:, BLANK] = SPACE, FRESH, BLANKS
    begins[:, BLANK, BLANKS] = False
    after[1], begins[1] = after[1, :, FRESH, None], True  # a text begins afresh whatever was before
    return after.reshape(16, 8), begins.reshape(16, 8)


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point.

    Characters that are newer than Python's tables count as the tokenizers library has them: a
    letter stays in one piece with an ``a``, a number with a ``1``.
    """
    import regex
    from tokenizers.pre_tokenizers import ByteLevel

    names = {"L": LETTER, "N": NUMBER}
    kinds = np.array([names.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)], np.uint8)
    kinds[[i for i in range(0x3001) if chr(i).isspace() and i not in range(0x1C, 0x20)]] = BLANK
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, probe, pattern in ((LETTER, "a", r"\p{L}"), (NUMBER, "1", r"\p{N}")):
        for char in regex.findall(pattern, every):
            if kinds[ord(char)] == OTHER and len(split(probe + char)) == 1:
                kinds[ord(char)] = kind
    return kinds


def _follow(kinds: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The state before each character.

    For every chunk the map from each possible entry state to the exit state is found first,
    all chunks at once; composing these maps in a parallel prefix scan gives the true entry
    states, from which one more walk gives all others.
    """
    chunks = np.zeros((-(-len(kinds) // CHUNK), CHUNK), np.uint8)
    chunks.ravel()[:len(kinds)] = kinds
    maps = np.tile(np.arange(8, dtype=np.uint8), (len(chunks), 1))
    step = after.ravel()
    for i in range(CHUNK):
        maps = step[chunks[:, i, None].astype(np.uint8) * 8 + maps]
    reach = 1
    while reach < len(maps):  # after each round a map covers twice as many chunks
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    state = np.full(len(chunks), FRESH, np.uint8)
    state[1:] = maps[:-1, FRESH]
    states = np.empty_like(chunks)
    for i in range(CHUNK):
        states[:, i] = state
        state = step[chunks[:, i] * 8 + state]
    return states.ravel()[:len(kinds)]


@dataclass
class Vocabulary:
    """Token bytes by id, merges in order as pairs of ids with the id they make, and special tokens."""

    tokens: list[bytes]
    merges: np.ndarray
    special: dict[bytes, int] = field(default_factory=dict)

    def __post_init__(self):
        self.kinds = _character_kinds()
        self.byte_ids = np.zeros(256, np.int32)
        for i, token in enumerate(self.tokens):
            if len(token) == 1:
                self.byte_ids[token[0]] = i

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From the JSON file of a byte-level BPE tokenizer without normalisation or prefix space."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split, model = spec["pre_tokenizer"], spec["model"]
        if (model["type"], split["type"], split["add_prefix_space"], spec["normalizer"]) != ("BPE", "ByteLevel", False, None):
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        # The file shows printable bytes as themselves and the others as the code points from 256 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        shown = {chr(b): b for b in plain}
        shown |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        special = {t["content"].encode("utf-8"): t["id"] for t in spec["added_tokens"]}
        tokens = [b""] * (1 + max([*model["vocab"].values(), *special.values()]))
        for text, i in special.items():
            tokens[i] = text
        ids = model["vocab"]
        for text, i in ids.items():
            if i not in special.values():
                tokens[i] = bytes(shown[c] for c in text)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        return cls(tokens, np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64).reshape(-1, 3), special)

    def pieces(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the pieces of all texts begin (with the end last), the number of each text's first
        piece (with the end last), and each piece's special token or -1."""
        if not len(data):
            return np.zeros(1, np.int64), np.zeros(len(bounds), np.int64), np.zeros(0, np.int32)
        raw, special = data.tobytes(), []
        for text, i in self.special.items():
            at = raw.find(text)
            while at >= 0:
                if np.searchsorted(bounds, at, "right") == np.searchsorted(bounds, at + len(text) - 1, "right"):
                    special.append((at, at + len(text), i))
                at = raw.find(text, at + len(text))
        edges = np.unique([*bounds, *(x for s in special for x in s[:2])]).astype(np.int64)

        lead = np.flatnonzero((data & 0xC0) != 0x80)
        points = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        kinds, last = self.kinds[points], np.zeros(len(points), bool)
        first = np.searchsorted(lead, edges[:-1])
        last[first[1:] - 1] = last[-1] = True
        blank = kinds == BLANK
        before_text = blank & ~last
        before_text[:-1] &= ~blank[1:]
        kinds[before_text] = np.where(points[before_text] == 0x20, LAST_SPACE, LAST_BLANK)
        mark = np.flatnonzero(points == 0x27)
        mark = mark[~last[mark]]
        one = points[mark + 1]
        kinds[mark[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        mark, one = mark[~last[mark + 1]], one[~last[mark + 1]]
        two = points[mark + 2]
        for a, b in ("re", "ve", "ll"):
            kinds[mark[(one == ord(a)) & (two == ord(b))]] = LONG
        kinds[first] += 8

        after, begins = _transducer()
        starts = lead[begins[kinds, _follow(kinds, after)]]
        if special:
            spans = np.array(sorted(special))
            inside = np.searchsorted(spans[:, 0], starts, "left") - 1  # the special token that begins before
            starts = starts[(inside < 0) | (starts >= spans[inside, 1])]
        ids = np.full(len(starts), -1, np.int32)
        for at, _, i in special:
            ids[np.searchsorted(starts, at)] = i
        return np.append(starts, len(data)), np.searchsorted(starts, bounds), ids
