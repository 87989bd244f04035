"""Exact top-k search by inner product, with bounds from segment statistics.

Vectors are cut into equal segments.  From the segments' means and deviations alone follows an
upper bound for an inner product, that is, a lower bound for the distance it stands for.  Few wide
segments rule out most candidates; more and narrower ones rule out most of the rest; only the
survivors are compared in full.  The bounds never rule out a true hit, so results are exact.

Queries and vectors are dealt into blocks, and every pair of blocks is one task, which returns its
best ``k`` per query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVELS = (4, 16)  # segments per vector, coarse to fine
QUERY_BLOCK, VECTOR_BLOCK = 2_000, 10_000


def _statistics(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Segment sums over the root of the segment length, and segment deviations: one row per vector."""
    parts = vectors.reshape(len(vectors), segments, -1)
    means = parts.mean(axis=2)
    return means * np.sqrt(parts.shape[2]), np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))


def _bounds(vectors: np.ndarray, segments: int) -> np.ndarray:
    return np.concatenate(_statistics(vectors, segments), axis=1)


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` best vectors by inner product, ties to the smaller id: (query id, ids, scores)."""
    width = -queries.shape[1] % LEVELS[-1]
    queries, vectors = (np.pad(x.astype(np.float64), ((0, 0), (0, width))) for x in (queries, vectors))
    coarse = _bounds(queries, LEVELS[0]) @ _bounds(vectors, LEVELS[0]).T
    fine_queries, fine_vectors = _bounds(queries, LEVELS[1]), _bounds(vectors, LEVELS[1])
    found = []
    for i, query in enumerate(queries):
        other = ids != query_ids[i]
        bound = np.where(other, coarse[i], -np.inf)
        likely = np.argpartition(-bound, min(k, len(bound) - 1))[:k]
        scores = vectors[likely[other[likely]]] @ query
        least = scores.min() - 0.5 if len(scores) == k else -np.inf  # scores are whole numbers
        left = np.flatnonzero(other & (bound >= least))
        left = left[fine_vectors[left] @ fine_queries[i] >= least]
        scores = vectors[left] @ query
        order = np.lexsort((ids[left], -scores))[:k]
        found.append((query_ids[i], ids[left[order]], scores[order]))
    return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _search(k: int) -> Callable:
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(vectors):
            found = best(_matrix(queries["vector"]), queries["vec_id"].to_numpy(), _matrix(vectors["vector"]), vectors["vec_id"].to_numpy(), k)
        lengths = [len(ids) for _, ids, _ in found]
        return pa.table(
            {
                "query_id": np.repeat(np.array([q for q, _, _ in found], np.int64), lengths),
                "vec_id": np.concatenate([np.zeros(0, np.int64), *(ids for _, ids, _ in found)]),
                "score": np.concatenate([np.zeros(0), *(s for _, _, s in found)]).astype(np.int64),
            }
        )

    return search


def whole_numbers(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``: floor(scale * x) of each component.  Vectors that are null, empty, or
    hold a null or non-finite component are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0)).where(finite)
    return usable.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, all if there are fewer.

    Both tables have ``vec_id`` (long) and ``vector`` (array of whole numbers); other columns are
    ignored.  A vector with the query's own id is no candidate, and vectors of another length than
    the query's never meet it.  The result has ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    equal scores rank by ``vec_id``.
    """

    def blocks(df: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        count = 1 + df.count() // size
        return df.select("vec_id", "vector", F.size("vector").alias("width"), F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(name)), count

    queries, query_blocks = blocks(queries, QUERY_BLOCK, "q")
    vectors, vector_blocks = blocks(vectors, VECTOR_BLOCK, "v")
    queries = queries.withColumn("v", F.explode(F.sequence(F.lit(0), F.lit(vector_blocks - 1)).cast("array<bigint>")))
    vectors = vectors.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)).cast("array<bigint>")))
    found = (
        queries.groupBy("q", "v", "width")
        .cogroup(vectors.groupBy("q", "v", "width"))
        .applyInArrow(_search(k), "query_id long, vec_id long, score long")
    )
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
