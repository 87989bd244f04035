"""Find stretches of words that repeat themselves, and keep their first period only.

A run with period ``q`` is a pair of places, ``q`` words apart, from which the text continues
alike for at least ``q`` words, and before and after which it differs: a maximal pair whose
distance is at most its common length.  They come from the tree of LCP intervals of each text:

1. rank all suffixes of a batch of texts by their first 1, 2, 4, ... words, and derive from the
   ranks how many words neighbouring suffixes have in common;
2. join intervals bottom-up, from long common parts to short ones.  An interval keeps its places
   in order, each with the class of the word to its left.  Where two intervals join, places of
   different classes whose distance meets the length constraints are a run; nothing is extended.

The two places of a run with its smallest period are neighbours in their interval, so each place
of the smaller interval is compared only with its two neighbours in the larger one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm import subwords
from starmart.llm.words import Words, joined, mix, split_words, whole_windows, windows

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _repetitive(words: Words, hashes: np.ndarray, size: int) -> np.ndarray:
    """Marks the texts in which some ``size`` consecutive words occur twice."""
    at = np.flatnonzero(whole_windows(words, size))
    text = words.text_of_word()[at]
    keys = windows(hashes, size)[at] ^ mix(text.astype(np.uint64))
    order = np.argsort(keys)
    twice = keys[order][1:] == keys[order][:-1]
    marks = np.zeros(len(words.first) - 1, bool)
    marks[text[order[1:][twice]]] = True
    return marks


def _ranks(texts: np.ndarray, hashes: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until no two of them are equal.

    ``texts`` numbers each word's text; suffixes of different texts are never equal.
    """
    n = len(texts)
    order = np.lexsort((hashes, texts))
    new = np.ones(n, bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (texts[order][1:] != texts[order][:-1])
    rank = np.empty(n, np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, step = [rank], 1
    alone = new & np.append(new[1:], True)
    active = np.sort(order[~alone])
    while len(active):
        ahead = np.minimum(active + step, n - 1)
        follows = (active + step < n) & (texts[ahead] == texts[active])
        key = rank[active].astype(np.int64) * (n + 1) + np.where(follows, rank[ahead] + 1, 0)
        order = np.argsort(key)
        active, key = active[order], key[order]
        before, places = rank[active], np.arange(len(active))
        group = np.maximum.accumulate(np.where(np.diff(before, prepend=-1) != 0, places, 0))
        new = np.diff(key, prepend=-1) != 0
        rank = rank.copy()
        rank[active] = before + np.maximum.accumulate(np.where(new, places, 0)) - group
        levels.append(rank)
        active = np.sort(active[~(new & np.append(new[1:], True))])
        step *= 2
    return levels


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words each pair of suffixes has in common."""
    a, b, length = a.copy(), b.copy(), np.zeros(len(a), np.int64)
    last = len(levels[0]) - 1
    for k in range(len(levels) - 1, -1, -1):
        # A place past the end is met only by the later suffix of a pair, which has ended then.
        same = (levels[k][np.minimum(a, last)] == levels[k][np.minimum(b, last)]) & (np.maximum(a, b) <= last)
        step = same.astype(np.int64) << k
        a, b, length = a + step, b + step, length + step
    return length


def _join(places: list[int], common: list[int], left: list[int], least: int, found: list[tuple[int, int, int]]) -> None:
    """Join the intervals of suffixes that share words, bottom-up, and add the runs to ``found``.

    ``places`` are in suffix order; ``common`` is each one's length in common with the next, 0 at the end.
    """
    open_intervals: list[tuple[int, list[int]]] = []
    for place, after in zip(places, common):
        interval = [place]
        while open_intervals and open_intervals[-1][0] >= after:
            shared, other = open_intervals.pop()
            small, interval = (other, interval) if len(other) < len(interval) else (interval, other)
            reach = max(least - shared, 1)
            for x in small:
                at = bisect_left(interval, x)
                for y in interval[max(at - 1, 0) : at + 1]:
                    if reach <= abs(x - y) <= shared and left[x] != left[y]:
                        found.append((min(x, y), abs(x - y) + shared, abs(x - y)))
            for x in small:
                interval.insert(bisect_left(interval, x), x)
        if after:
            open_intervals.append((after, interval))


def find_runs(words: Words, least: int) -> np.ndarray:
    """All runs of at least ``least`` words and two periods: rows of first word, length and period."""
    hashes = words.hashes()
    # A run's common part is at least half of it.
    size = (least + 1) // 2
    at = np.flatnonzero(_repetitive(words, hashes, size)[words.text_of_word()]) if len(words) else np.zeros(0, np.int64)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    texts = words.text_of_word()[at]
    levels = _ranks(texts, hashes[at])
    order = np.argsort(levels[-1])
    # Neighbours with too few words in common for their number to matter are told by an early rank.
    early = levels[min(size.bit_length() - 1, len(levels) - 1)][order]
    near = np.flatnonzero(early[1:] == early[:-1])
    common = np.zeros(len(order), np.int64)
    common[near] = _common(levels, order[near], order[near + 1])
    common[common < size] = 0

    # Top intervals, without those whose places all lie further apart than they have words in common.
    top = np.concatenate([[0], np.cumsum(common == 0)[:-1]])
    inside = np.flatnonzero((common > 0) | (np.append(0, common[:-1]) > 0))
    by_place = inside[np.lexsort((order[inside], top[inside]))]
    gap = np.full(top[-1] + 1, len(order))
    same = top[by_place][1:] == top[by_place][:-1]
    np.minimum.at(gap, top[by_place][1:][same], np.diff(order[by_place])[same])
    longest = np.zeros(top[-1] + 1, np.int64)
    np.maximum.at(longest, top[inside], common[inside])
    inside = inside[(gap <= longest)[top[inside]]]

    # The class of a text's first word is its own.
    classes = levels[0][np.maximum(np.arange(len(at)) - 1, 0)].astype(np.int64)
    classes[np.diff(texts, prepend=-1) != 0] = -1
    found: list[tuple[int, int, int]] = []
    _join(order[inside].tolist(), common[inside].tolist(), classes.tolist(), least, found)
    runs = np.array(found, np.int64).reshape(-1, 3)
    # A stretch also repeats at multiples of its period; the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[(np.diff(runs[:, :2], axis=0, prepend=-1) != 0).any(axis=1)]
    runs[:, 0] = at[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapser(least: int) -> Callable:
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in subwords.slices(batch["text"]):
                words = split_words(batch["text"][part.start : part.stop])
                runs = find_runs(words, least)
                start, length, period = runs.T
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                text = np.searchsorted(words.first, start, side="right") - 1
                offsets = np.searchsorted(text, np.arange(len(words.first)))
                spans = pa.StructArray.from_arrays([pa.array(x) for x in (start - words.first[text], length, period)], fields=list(_RUN))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][part.start : part.stop],
                        joined(words, np.cumsum(change[:-1]) > 0),
                        pa.array(words.per_text, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
                    ],
                    ["doc_id", "text", "n_words", "runs"],
                )

    return collapse


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Cut each periodic stretch of at least ``least`` words and two periods down to its first period.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Words are runs of
    characters other than ASCII white space.  The result has one row per input row, repeated ids
    included: ``doc_id``, ``text`` (the kept words, joined by one space), ``n_words`` (before) and
    ``runs``: every maximal stretch with its first word, length and smallest period, by first word,
    then period.  Runs may overlap; a word goes if any run has it after its first period.  A null or
    empty text has no words and gives an empty text.

    Texts are searched where they are read, without a shuffle, a few megabytes or one text at a time.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _collapser(least), "doc_id long, text string, n_words long, runs array<struct<start:long,length:long,period:long>>"
    )
