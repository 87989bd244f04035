"""Words of whole texts as numpy arrays, for use inside Spark tasks.

A batch of texts stays one byte buffer.  Word borders and 64-bit word hashes
are computed for all of its words at once, so a task handles tens of megabytes
of text without a Python object per word.  Equal words have equal hashes in
every task and run.  Hashes are 64 bits wide: two different words of a corpus
with 10^9 distinct words share one with a probability of about 3%.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 20  # bytes hashed at once; bounds the temporary arrays
_BASE = 0x9E3779B97F4A7C15 | 1


def _table(separators: bytes) -> np.ndarray:
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    return inside


#: Bytes that belong to a word, when words are split at ASCII white space.
NOT_SPACE = _table(b"\x20\x09\x0a\x0b\x0c\x0d")
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: list[np.ndarray] = []


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, one per byte of a slice."""
    if not _powers:
        inverse = pow(_BASE, -1, 1 << 64)
        for base in (_BASE, inverse):
            steps = np.full(SLICE, base, dtype=np.uint64)
            steps[0] = 1
            _powers.append(np.multiply.accumulate(steps))
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that sums of them stay evenly spread."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """All words of a batch of texts.

    ``data`` holds the bytes, ``starts`` and ``ends`` each word's borders in it, and
    ``first`` the index of each text's first word, with the word count at its end.
    """

    data: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.per_text)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        power, inverse = _power_tables()
        out = np.empty(len(self), dtype=np.uint64)
        at = 0
        while at < len(self):
            origin = self.starts[at]
            upto = int(np.searchsorted(self.ends, origin + SLICE, side="left"))
            if upto <= at:  # a single word longer than a slice
                word = self.data[origin : self.ends[at]].tobytes()
                out[at] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
                at += 1
                continue
            piece = self.data[origin : self.ends[upto - 1]]
            sums = np.zeros(len(piece) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[piece] * power[: len(piece)], out=sums[1:])
            a, b = self.starts[at:upto] - origin, self.ends[at:upto] - origin
            out[at:upto] = (sums[b] - sums[a]) * inverse[a]
            at = upto
        return mix(out)

    def word(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].tobytes().decode("utf-8", "replace")


def split_words(texts: pa.Array | pa.ChunkedArray, inside: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Split each text at runs of bytes that ``inside`` excludes.  A null text has no words.

    ``lower`` turns A to Z into lower case and leaves all other letters as they are.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    n = len(texts)
    if not n:
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, np.uint8), np.zeros(1, np.int64), none, none, np.zeros(1, np.int64))
    borders = np.frombuffer(offsets, dtype=np.int64, count=n + 1 + texts.offset)[texts.offset :]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    whole = whole[borders[0] : borders[-1]]
    borders = borders - borders[0]
    if lower:
        whole = _LOWER[whole]
    word = inside[whole]
    before = np.zeros(len(word) + 1, dtype=bool)
    before[1:] = word
    before[borders] = False  # a word never runs on into the next text
    starts = np.flatnonzero(word & ~before[:-1])
    after = np.zeros(len(word) + 1, dtype=bool)
    after[:-1] = word
    after[borders] = False
    ends = np.flatnonzero(word & ~after[1:]) + 1
    return Words(whole, borders, starts, ends, np.searchsorted(starts, borders, side="left"))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words, texts' borders ignored."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, dtype=np.uint64)
    factor = 1
    for i in range(size):
        out += hashes[i : i + count] * np.uint64(factor)
        factor = factor * (_BASE + 2 * size) % (1 << 64)
    return mix(out)


def whole_windows(words: Words, size: int) -> np.ndarray:
    """Marks the windows of ``size`` words that lie within one text."""
    count = max(0, len(words) - size + 1)
    room = np.repeat(words.first[1:], words.per_text)[:count] - np.arange(count)
    return room >= size


def joined(words: Words, gone: np.ndarray) -> pa.Array:
    """Each text's words, split at ASCII white space, without those marked as gone, joined by one space."""
    changed = np.zeros(len(words.first) - 1, bool)
    changed[words.text_of_word()[gone]] = True
    texts = []
    for i, (a, b) in enumerate(zip(words.first.tolist(), words.first[1:].tolist())):
        text = words.data[words.texts[i] : words.texts[i + 1]].tobytes().split()
        texts.append(b" ".join(compress(text, ~gone[a:b]) if changed[i] else text))
    return pa.array(texts, pa.binary()).cast(pa.string())
