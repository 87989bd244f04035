"""Look up packed keys in an index that is spread over the cluster.

Texts are dealt into parts of a few megabytes.  Each part asks about its distinct
keys: they are sorted, cut into one slice per bucket and sent as binary values, so
a shuffle moves a few large rows instead of one row per word.  A bucket sees what
all parts ask about its range of keys and replies to each part in the order of its
question.  A part repeats a key once, however often its texts do, so one passage or
word that a third of all texts share sends a bucket one key per part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_BYTES = 2_000_000
BUCKET_BYTES = 6_000_000
ASKED = "part long, bucket int, keys binary, extra binary"
REPLIED = "part long, bucket int, reply binary, extra binary"


def in_parts(docs: DataFrame, text: str = "text", part_bytes: int = PART_BYTES) -> tuple[DataFrame, int]:
    """``docs`` with a column ``part``, and the number of buckets that suits their size.

    Parts hold about ``part_bytes`` of text each; a longer text has a part of its own size.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts, buckets = 1 + total // part_bytes, 1 + total // BUCKET_BYTES
    return docs.withColumn("part", F.pmod(F.xxhash64(*docs.columns), F.lit(parts))), buckets


def slices(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """The slice of sorted 64-bit ``keys`` that belongs to each bucket, empty ones left out."""
    width = (1 << 64) // buckets + 1
    borders = np.array([i * width for i in range(1, buckets)], dtype=np.uint64)
    cuts = [0, *np.searchsorted(keys, borders, side="left").tolist(), len(keys)]
    for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            yield bucket, slice(a, b)


def question(part: int, rows: list[tuple[int, bytes, bytes | None]]) -> pa.Table:
    """Rows of ``ASKED`` from (bucket, keys, extra)."""
    return pa.table(
        {
            "part": pa.array([part] * len(rows), pa.int64()),
            "bucket": pa.array([r[0] for r in rows], pa.int32()),
            "keys": pa.array([r[1] for r in rows], pa.binary()),
            "extra": pa.array([r[2] for r in rows], pa.binary()),
        }
    )


def reply(asked: pa.Table, replies: list[bytes]) -> pa.Table:
    """Rows of ``REPLIED``: one reply for each question, which keeps its address and ``extra``."""
    return pa.table(
        {
            "part": asked["part"],
            "bucket": asked["bucket"],
            "reply": pa.array(replies, pa.binary()),
            "extra": asked["extra"],
        }
    )


def in_order(replied: pa.Table) -> tuple[list[bytes], list[bytes | None]]:
    """A part's replies and extras by ascending bucket, the order in which it asked."""
    replied = replied.sort_by("bucket")
    return replied["reply"].to_pylist(), replied["extra"].to_pylist()


def pack_bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def unpack_bits(data: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=count).astype(bool)
