"""Subword ids of whole texts, by encoding each distinct word of a batch once.

A byte-level tokenizer cuts a text into pieces before it merges bytes, and never joins
a white-space run to the word before it.  So the ids of a text are those of its words,
each with the white space in front of it, one after the other.  The one exception, a
non-ASCII space followed by an ASCII one, is left to the tokenizer as a whole text.

A process remembers the ids of recent words, since most words of a batch were in earlier ones too.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starmart.llm.words import Words, split_words

SLICE_BYTES = 4_000_000  # of text encoded at once
_JOINED = 2_000  # words that the tokenizer gets as one text
_AT_ONCE = 16  # such texts per call; the tokenizer's own records take over 100 bytes per id until it returns
REMEMBERED = 3_000_000  # ids of words; with more than that, a process starts to remember anew
_MIXED_SPACES = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][\t-\r ]"


class Encoder:
    """A tokenizer, its number of ids, and the ids of words that it has seen, by ascending word hash."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self._begins, self._lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def look_up(self, hashes: np.ndarray, pieces: Callable[[np.ndarray], list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, with the place and number of each word's ids in it.

        ``hashes`` are distinct and ascend; ``pieces`` gives the bytes of the words at some of their places.
        """
        if len(self._ids) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self._hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self._hashes)
        known[inside] = self._hashes[at[inside]] == hashes[inside]
        new = np.flatnonzero(~known)
        ids, begins, lengths = _encode_pieces(self.tokenizer, pieces(new))
        self._begins = np.insert(self._begins, at[new], begins + len(self._ids))
        self._lengths = np.insert(self._lengths, at[new], lengths)
        self._hashes = np.insert(self._hashes, at[new], hashes[new])
        self._ids = np.concatenate([self._ids, ids])
        at = np.searchsorted(self._hashes, hashes)
        return self._ids, self._begins[at], self._lengths[at]


@lru_cache(maxsize=2)
def load(path: str) -> Encoder:
    return Encoder(path)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> list[slice]:
    """Cut a column of texts into runs of about ``most`` bytes, at least one text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    cuts = [0]
    while cuts[-1] < len(texts):
        before = ends[cuts[-1] - 1] if cuts[-1] else 0
        cuts.append(max(cuts[-1] + 1, int(np.searchsorted(ends, before + most, side="right"))))
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def _with_spaces(words: Words) -> Words:
    """The same texts cut into words with the white space before them; a text's last piece may be white space only."""
    starts = np.empty_like(words.starts)
    starts[1:] = words.ends[:-1]
    full = words.per_text > 0
    starts[words.first[:-1][full]] = words.texts[:-1][full]
    last = words.texts[:-1].copy()
    last[full] = words.ends[words.first[1:][full] - 1]
    open_end = np.flatnonzero(last < words.texts[1:])
    at = words.first[1:][open_end]
    first = words.first.copy()
    first[1:] += np.cumsum(last < words.texts[1:])
    return Words(words.data, words.texts, np.insert(starts, at, last[open_end]), np.insert(words.ends, at, words.texts[1:][open_end]), first)


def _encode_pieces(tokenizer: Tokenizer, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids in one array, with the place and the number of each piece's ids.

    Pieces of the common form, one space and a word, are encoded many at a time, with a line
    break between them that the tokenizer keeps as an id of its own.
    """
    common = np.array([p[:1] == b" " and p[1:2] not in b" \t\n\r\x0b\x0c" for p in pieces], bool)
    alone = np.flatnonzero(~common).tolist()
    newline = tokenizer.encode("\n", add_special_tokens=False).ids
    groups = np.split(np.flatnonzero(common), np.arange(_JOINED, common.sum(), _JOINED)) if common.any() else []
    begins, lengths = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
    flat, total = [], 0
    calls = (groups[i : i + _AT_ONCE] for i in range(0, len(groups), _AT_ONCE))
    joined = ([b"\n".join([pieces[i] for i in g.tolist()]).decode("utf-8") for g in call] for call in calls)
    found = (np.array(encoded.ids, np.uint32) for texts in joined for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False))
    for group, ids in zip(groups, found):
        borders = np.flatnonzero(ids == newline[0])
        if len(newline) != 1 or len(borders) != len(group) - 1:
            alone += group.tolist()
            continue
        starts = np.concatenate([[0], borders + 1])
        begins[group] = total + starts
        lengths[group] = np.concatenate([borders, [len(ids)]]) - starts
        flat.append(ids)
        total += len(ids)
    for i, encoded in zip(alone, tokenizer.encode_batch_fast([pieces[i].decode("utf-8") for i in alone], add_special_tokens=False)):
        begins[i], lengths[i] = total, len(encoded.ids)
        flat.append(np.array(encoded.ids, np.uint32))
        total += len(encoded.ids)
    return np.concatenate(flat) if flat else np.zeros(0, np.uint32), begins, lengths


def encode(encoder: Encoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in one array, and each text's first place in it, with the total at the end."""
    whole = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, _MIXED_SPACES), False).to_numpy(zero_copy_only=False))
    words = _with_spaces(split_words(texts))
    distinct, sample, place = np.unique(words.hashes(), return_index=True, return_inverse=True)
    starts, ends = words.starts[sample], words.ends[sample]
    flat, begins, lengths = encoder.look_up(
        distinct, lambda some: [words.data[a:b].tobytes() for a, b in zip(starts[some].tolist(), ends[some].tolist())]
    )
    counts = lengths[place]
    ends = np.cumsum(counts)
    ids = flat[np.repeat(begins[place] - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)]
    first = np.concatenate([[0], ends])[words.first]
    if len(whole):
        each = np.split(ids, first[1:-1])
        for i in whole:
            each[i] = np.array(encoder.tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, np.uint32)
        ids, first = np.concatenate(each), np.concatenate([[0], np.cumsum([len(x) for x in each])])
    return ids, first
