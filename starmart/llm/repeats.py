"""Remove passages that an earlier document already has.

A passage is a run of at least ``window`` words.  Each document is cut into
non-overlapping reference blocks of about half a window, so every repeated passage
holds at least one whole block of the document it repeats.  Three steps find them:

1. index the blocks of all documents and probe them with every rolling window of
   block length; hits are anchors;
2. extend anchors: every window of full length around one is looked up again, to
   learn whether a document with a smaller id has it too;
3. join neighbouring windows that do into maximal repeats and cut their words.

Blocks and windows meet as 64-bit hashes of their word sequences in buckets of the
key range (``exchange``), never as pairs of documents: a passage in a third of all
documents costs one key per part of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm import exchange
from starmart.llm.words import Words, split_words, whole_windows, windows

KEY_BYTES = 6  # of a probe; its bucket stands for the leading bits
_BLOCK, _TWICE = np.uint64(1), np.uint64(2)


def _probes(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rolling windows of block length: sorted keys with two flags, the place of each
    position's key among them, and the positions.

    Flag 1: the window is a reference block of some document.  Flag 2: it occurs twice.
    """
    at = np.flatnonzero(whole_windows(words, size))
    keys = (windows(hashes, size)[at] << np.uint64(2)) >> np.uint64(2) << np.uint64(2)
    distinct, place, count = np.unique(keys, return_inverse=True, return_counts=True)
    from_start = at - np.repeat(words.first[:-1], words.per_text)[at]
    distinct[place[from_start % size == 0]] |= _BLOCK
    distinct[count > 1] |= _TWICE
    return distinct, place, at


def _short(keys: np.ndarray) -> bytes:
    return keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()


def _ask_blocks(size: int, buckets: int) -> Callable:
    def ask(table: pa.Table) -> pa.Table:
        words = split_words(table["text"])
        keys, _, _ = _probes(words, words.hashes(), size)
        rows = [(b, _short(keys[s]), None) for b, s in exchange.slices(keys, buckets)]
        return exchange.question(table["part"][0].as_py(), rows)

    return ask


def _find_anchors(asked: pa.Table) -> pa.Table:
    """Flag each asked window that is a reference block somewhere and occurs more than once."""
    questions = asked["keys"].to_pylist()
    raw = np.frombuffer(b"".join(questions), np.uint8).reshape(-1, KEY_BYTES)
    keys = np.zeros((len(raw), 8), np.uint8)
    keys[:, :KEY_BYTES] = raw
    keys = keys.view(np.uint64).ravel()
    _, place, count = np.unique(keys >> np.uint64(2), return_inverse=True, return_counts=True)
    block = np.zeros(len(count), bool)
    block[place[(keys & _BLOCK) > 0]] = True
    count[place[(keys & _TWICE) > 0]] = 2
    anchor = (block & (count > 1))[place]
    cuts = np.cumsum([len(q) // KEY_BYTES for q in questions])[:-1]
    return exchange.reply(asked, [exchange.pack_bits(x) for x in np.split(anchor, cuts)])


def _candidates(words: Words, anchors: list[bytes], window: int, size: int, buckets: int, ids: np.ndarray):
    """Windows of full length around an anchor: distinct sorted keys, the smallest document of
    each, the place of each window's key, the windows' positions and their documents."""
    hashes = words.hashes()
    keys, place, at = _probes(words, hashes, size)
    flags = [exchange.unpack_bits(a, s.stop - s.start) for a, (_, s) in zip(anchors, exchange.slices(keys, buckets))]
    hit = np.zeros(len(words) + 1, np.int64)
    if flags:
        hit[1 + at[np.concatenate(flags)[place]]] = 1
    hit = np.cumsum(hit)
    starts = np.flatnonzero(whole_windows(words, window))
    starts = starts[hit[starts + window - size + 1] > hit[starts]]
    docs = ids[words.text_of_word()[starts]]
    keys, place = np.unique(windows(hashes, window)[starts], return_inverse=True)
    smallest = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(smallest, place, docs)
    return keys, smallest, place, starts, docs


def _ask_windows(window: int, size: int, buckets: int) -> Callable:
    def ask(table: pa.Table, replied: pa.Table) -> pa.Table:
        if not len(table):
            return exchange.question(0, [])
        anchors, _ = exchange.in_order(replied)
        words = split_words(table["text"])
        keys, smallest, _, _, _ = _candidates(words, anchors, window, size, buckets, table["doc_id"].to_numpy())
        rows = [(b, keys[s].tobytes(), smallest[s].tobytes()) for b, s in exchange.slices(keys, buckets)]
        # The anchors come back with the replies: bucket -1 - b holds those of bucket b.
        echo = [(-1 - b, b"", a) for b, a in zip(replied.sort_by("bucket")["bucket"].to_pylist(), anchors)]
        return exchange.question(table["part"][0].as_py(), rows + echo)

    return ask


def _find_earlier(asked: pa.Table) -> pa.Table:
    """Flag each asked window that occurs in a document before the asking part's first one with it."""
    if asked["bucket"][0].as_py() < 0:
        return exchange.reply(asked, [b""] * len(asked))
    questions = asked["keys"].to_pylist()
    keys = np.frombuffer(b"".join(questions), np.uint64)
    docs = np.frombuffer(b"".join(asked["extra"].to_pylist()), np.int64)
    distinct, place = np.unique(keys, return_inverse=True)
    smallest = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(smallest, place, docs)
    earlier = smallest[place] < docs
    cuts = np.cumsum([len(q) // 8 for q in questions])[:-1]
    replied = exchange.reply(asked, [exchange.pack_bits(x) for x in np.split(earlier, cuts)])
    return replied.set_column(3, "extra", pa.nulls(len(asked), pa.binary()))


def _cut(window: int, size: int, buckets: int) -> Callable:
    def cut(table: pa.Table, replied: pa.Table) -> pa.Table:
        replies, extras = exchange.in_order(replied)
        order = replied.sort_by("bucket")["bucket"].to_pylist()
        anchors = [x for b, x in zip(order, extras) if b < 0][::-1]
        ids = table["doc_id"].to_numpy()
        words = split_words(table["text"])
        keys, smallest, place, starts, docs = _candidates(words, anchors, window, size, buckets, ids)
        flags = [exchange.unpack_bits(r, s.stop - s.start) for r, (_, s) in zip([r for b, r in zip(order, replies) if b >= 0], exchange.slices(keys, buckets))]
        change = np.zeros(len(words) + 1, np.int64)
        if flags:
            repeated = starts[np.concatenate(flags)[place] | (docs > smallest[place])]
            np.add.at(change, repeated, 1)
            np.add.at(change, repeated + window, -1)
        removed = np.cumsum(change[:-1]) > 0
        kept, spans = [], []
        for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
            text = words.data[words.texts[i] : words.texts[i + 1]].tobytes().split()
            gone = removed[a:b]
            edges = []
            if gone.any():
                text = compress(text, ~gone)
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2).tolist()
            kept.append(b" ".join(text))
            spans.append([{"start": s, "end": e} for s, e in edges])
        counts = np.concatenate([[0], np.cumsum(removed)])
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "text": pa.array(kept, pa.binary()).cast(pa.string()),
                "n_words": pa.array(words.per_text, pa.int64()),
                "n_removed": pa.array(np.diff(counts[words.first]), pa.int64()),
                "repeats": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            }
        )

    return cut


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Cut every passage of at least ``window`` words that starts in a document with a smaller id.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Words are runs of
    characters other than ASCII white space.  The result has one row per input row: ``doc_id``,
    ``text`` (the kept words, joined by one space), ``n_words``, ``n_removed`` and ``repeats``
    (the removed maximal runs, as word positions, the end excluded).

    A null or empty text has no words and gives an empty text.  Rows with the same id count as
    one document: they never remove each other's words.  Rows without an id are left out.
    """
    size = (window + 1) // 2
    parts, buckets = exchange.in_parts(docs.select("doc_id", "text").where("doc_id is not null"))
    grouped = parts.groupBy("part")
    anchors = grouped.applyInArrow(_ask_blocks(size, buckets), exchange.ASKED).groupBy("bucket").applyInArrow(_find_anchors, exchange.REPLIED)
    earlier = (
        grouped.cogroup(anchors.groupBy("part"))
        .applyInArrow(_ask_windows(window, size, buckets), exchange.ASKED)
        .groupBy("bucket")
        .applyInArrow(_find_earlier, exchange.REPLIED)
    )
    return grouped.cogroup(earlier.groupBy("part")).applyInArrow(
        _cut(window, size, buckets),
        "doc_id long, text string, n_words long, n_removed long, repeats array<struct<start:long,end:long>>",
    )
