"""Pack documents into training sequences of one length and of similar attention cost.

The time that a sequence takes grows with its tokens and, within each document, with their
square.  Each task packs a few million tokens at a time: it plans as many sequences as they
fill, then deals the documents out by descending length, each to the sequence of lowest cost
that has room.  A document is cut only if it is longer than a sequence or fits nowhere whole.
Tokens that are left over fill sequences of 1, 2, 4, ... tokens, which need no padding either.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starmart.llm import subwords

GROUP_TOKENS = 2_000_000  # packed together in a task
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"


def cost(lengths: np.ndarray, even_at: float) -> np.ndarray:
    """Estimated time for pieces of these lengths: both parts are equal at ``even_at`` tokens."""
    return lengths + lengths * (lengths / even_at)


def room_for(total: int, longest: int) -> np.ndarray:
    """Lengths of the sequences that ``total`` tokens fill exactly: whole ones, then powers of two."""
    rest = total % longest
    powers = [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
    return np.array([longest] * (total // longest) + powers, np.int64)


def pack(lengths: np.ndarray, longest: int, even_at: float) -> np.ndarray:
    """Pieces of documents of these ``lengths``: rows of document, start, length, sequence, offset."""
    room = room_for(int(lengths.sum()), longest)
    free, spent, pieces = room.copy(), np.zeros(len(room)), []

    def put(doc: int, start: int, length: int, sequence: int) -> None:
        pieces.append((doc, start, length, sequence, room[sequence] - free[sequence]))
        free[sequence] -= length
        spent[sequence] += cost(length, even_at)

    whole, used = lengths // longest, 0
    for doc in np.flatnonzero(whole).tolist():
        for part in range(int(whole[doc])):
            put(doc, part * longest, longest, used)
            used += 1
    rest = lengths % longest
    for doc in np.argsort(-rest, kind="stable")[: np.count_nonzero(rest)].tolist():
        start, length = int(whole[doc]) * longest, int(rest[doc])
        while length:
            fits = np.flatnonzero(free >= length)
            if not len(fits):
                fits = np.flatnonzero(free)
            sequence = int(fits[spent[fits].argmin()])
            part = min(length, int(free[sequence]))
            put(doc, start, part, sequence)
            start, length = start + part, length - part
    return np.array(pieces, np.int64).reshape(-1, 5)


def _packer(tokenizer_path: str, end_id: int, longest: int, even_at: float) -> Callable:
    def pack_group(docs: list, ids: list, lengths: list, base: int) -> tuple[pa.RecordBatch, int]:
        flat, counts = np.concatenate(ids), np.concatenate(lengths)
        pieces = pack(counts, longest, even_at)
        pieces = pieces[np.lexsort((pieces[:, 4], pieces[:, 3]))]
        doc, start, length, sequence, offset = pieces.T
        borders = np.concatenate([[0], np.cumsum(length)])
        begins = (np.cumsum(counts) - counts)[doc] + start
        tokens = flat[np.repeat(begins - borders[:-1], length) + np.arange(borders[-1])].astype("<u4")
        binary = pa.Array.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer((4 * borders).tobytes()), pa.py_buffer(tokens.tobytes())])
        columns = [pa.concat_arrays(docs).take(pa.array(doc)), *map(pa.array, (start, length, counts[doc], base + sequence, offset)), binary.cast(pa.binary())]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _PIECES.split(", ")]), base + int(sequence[-1]) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subwords.load(tokenizer_path)
        base = TaskContext.get().partitionId() << 33
        docs, ids, lengths, total = [], [], [], 0
        for batch in batches:
            for part in subwords.slices(batch["text"]):
                tokens, first = subwords.encode(encoder, batch["text"][part.start : part.stop])
                docs.append(batch["doc_id"][part.start : part.stop])
                ids.append(np.insert(tokens, first[1:], end_id))
                lengths.append(np.diff(first) + 1)
                total += len(ids[-1])
                if total >= GROUP_TOKENS:
                    packed, base = pack_group(docs, ids, lengths, base)
                    yield packed
                    docs, ids, lengths, total = [], [], [], 0
        if total:
            yield pack_group(docs, ids, lengths, base)[0]

    return run


def pack_documents(
    docs: DataFrame, longest: int = 2048, end_id: int = 1, even_at: float = 4096.0, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode each text, append ``end_id``, and place all ids in sequences of ``longest`` tokens.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  A null or empty text
    is the end id alone.  The result has one row per piece of a document: ``doc_id``, ``start`` (ids of
    the document before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the
    sequence) and ``tokens`` (little-endian unsigned 32-bit integers).  Each id lies in one piece.
    Rows that share an id, or have none, are packed one by one.

    Every sequence is full: shorter ones, at most a dozen per group of ``GROUP_TOKENS``, have a
    power of two as their length.  Tasks pack the rows they read, without a shuffle; they sort them
    first, so that a task that runs again after a lost executor gives the same pieces.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = docs.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    return rows.mapInArrow(_packer(tokenizer_path, end_id, longest, even_at), _PIECES)
