"""Find near copies of documents by circulant MinHash, banding and exact verification.

A document's set holds the hashes of its distinct word shingles.  Two permutations give the
whole signature: the first one spreads shingles over a ring of positions, and coordinate k is
the smallest value that the second one, shifted by k, has at the set's positions.  The values
of one shingle for all coordinates are neighbours in memory, so a signature costs one running
minimum over slices.

Bands of the signature put similar documents into common buckets.  Equal sets are joined
beforehand and take part once.  A bucket's smallest document is its pivot, and all buckets of
a pivot form a cell, which gets each document's text once.  Inside a cell, links are confirmed
on the full sets by a search that compares a document only with those not yet connected to it,
so a group of copies costs little more than one comparison each.  A cell of more than
``CELL_DOCS`` documents is cut into blocks, and every pair of blocks is searched by a task of
its own.  Connected components then join the links of all cells.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.subwords import slices
from starmart.llm.words import Words, mix, split_words, windows
from starmart.operators.components import connected_components
from starmart.session import stage

RING_BITS = 20
#: 40 bands of 5 values: two documents of similarity 0.8 miss each other in all bands with a
#: probability of 10**-7.
BANDS, ROWS = 40, 5
CELL_DOCS = 1_000  # in a block of a cell
BIN_BYTES = 2_000_000  # of text that a task holds at once, apart from larger cells


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The first permutation, and the second one with all its shifts as rows."""
    rng, ring = np.random.default_rng(20), 1 << RING_BITS
    first = rng.permutation(ring)
    second = rng.permutation(ring).astype(np.uint32)
    return first, np.lib.stride_tricks.sliding_window_view(np.concatenate([second, second[: BANDS * ROWS]]), BANDS * ROWS)


def signature(shingles: np.ndarray) -> np.ndarray:
    first, shifts = _permutations()
    at = first[(shingles >> np.uint64(64 - RING_BITS)).astype(np.int64)]
    return np.min([shifts[at[i : i + 4096]].min(axis=0) for i in range(0, len(at), 4096)], axis=0)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    odd = np.random.default_rng(21).integers(1, 1 << 62, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
    return mix((signatures.reshape(-1, BANDS, ROWS).astype(np.uint64) * odd).sum(axis=2, dtype=np.uint64) + odd[:, 0]).view(np.int64)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; all its words as one shingle, if it has fewer."""
    hashes = words.hashes()
    shingles = windows(hashes, size)
    for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
        yield np.unique(shingles[a : b - size + 1]) if b - a >= size else windows(hashes[a:b], b - a)[: b - a]


def _describe(size: int) -> Callable:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                counts, digests, signatures = [], [], []
                for shingles in shingle_sets(split_words(batch["text"][part.start : part.stop], lower=True), size):
                    counts.append(len(shingles))
                    digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                    signatures.append(signature(shingles) if len(shingles) else np.zeros(BANDS * ROWS, np.uint32))
                keys = band_keys(np.array(signatures))
                keys = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS), pa.int32()), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][part.start : part.stop], pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), keys],
                    ["doc_id", "n_shingles", "digest", "bands"],
                )

    return describe


def linked(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets whose similarity is ``percent`` or more, directly or through others.

    Each connected group is searched from its first set outwards.  A set is compared with those
    outside the group so far, each pair once at most.
    """
    lengths = np.array([len(s) for s in sets])
    free = np.arange(len(sets))
    while len(free) > 1:
        queue, free = [free[0]], free[1:]
        while queue and len(free):
            x = queue.pop()
            near = free[(100 * np.minimum(lengths[free], lengths[x]) >= percent * np.maximum(lengths[free], lengths[x]))]
            if not len(near):
                continue
            others = np.concatenate([sets[i] for i in near])
            place = np.minimum(np.searchsorted(sets[x], others), lengths[x] - 1)
            common = np.add.reduceat((sets[x][place] == others).astype(np.int64), np.cumsum(lengths[near]) - lengths[near])
            found = near[100 * common >= percent * (lengths[near] + lengths[x] - common)]
            if len(found):
                yield from ((int(x), int(y)) for y in found)
                queue.extend(found.tolist())
                free = free[~np.isin(free, found)]


def _link(size: int, percent: int) -> Callable:
    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("i", "ascending"), ("j", "ascending"), ("doc_id", "ascending")])
        ids = table["doc_id"].to_numpy()
        task = np.stack([table[c].to_numpy() for c in ("cell", "i", "j")])
        cuts = [0, *(np.flatnonzero((task[:, 1:] != task[:, :-1]).any(axis=0)) + 1).tolist(), len(ids)]
        sets = list(shingle_sets(split_words(table["text"], lower=True), size))
        found = [(ids[a + x], ids[a + y]) for a, b in zip(cuts, cuts[1:]) for x, y in linked(sets[a:b], percent)]
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    return link


def _links(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links between representatives of equal sets."""
    keys = classes.select("doc_id", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.min("doc_id").alias("cell"), F.count(F.lit(1)).alias("n")).where("n > 1")
    cells = stage(keys.join(buckets, "key").select("cell", "doc_id").distinct(), "cells")
    blocks = cells.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CELL_DOCS).alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), "blocks")
    tasks = (
        cells.join(blocks, "cell")
        .select("cell", "doc_id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("cell", "doc_id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    # A merge join at every size: its disk use follows the texts and can be foreseen from a small run.
    texts = docs.select("doc_id", "text").join(tasks.hint("merge"), "doc_id")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    binned = texts.withColumn("bin", F.pmod(F.xxhash64("cell", "i", "j"), F.lit(1 + total // BIN_BYTES)))
    return binned.groupBy("bin").applyInArrow(_link(size, percent), "a long, b long")


def near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  A to Z count as lower
    case, and words are runs of characters other than ASCII white space.  A text of fewer than
    ``shingle`` words has all of them as its one shingle.

    The result has one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id among the documents it is linked with, directly or through others) and ``kept`` (it is that
    document).  A null text, or one without words, has no shingles and stays on its own.  Rows with
    the same id and text are all kept or all dropped; rows without an id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    described = stage(docs.mapInArrow(_describe(shingle), "doc_id long, n_shingles long, digest binary, bands array<long>"), "signatures")
    equal = described.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    classes = described.join(equal, "digest").where("doc_id = first_id").dropDuplicates(["doc_id", "digest"])
    components = connected_components(_links(docs, classes, shingle, percent))
    component = F.coalesce("component", "first_id", "doc_id")
    return (
        described.select("doc_id", "n_shingles", "digest")
        .join(equal, "digest", "left")
        .join(components, F.col("first_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
    )
