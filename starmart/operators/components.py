"""Connected components of a graph whose links are a DataFrame.

Rounds alternate two steps that keep every component connected while its links move to
smaller ids.  A large star links a node's larger neighbours to its smallest one; a small
star does the same for the smaller neighbours.  The rounds needed grow with the logarithm
of a component's size, also on a long chain with ascending ids.  Each step is one grouped
minimum and one join, so a node with very many links is combined map-side and split by
adaptive execution.  Every round is stored as Parquet, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import stage


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("a != b").unionByName(smallest.select("a", F.col("low").alias("b"))).distinct()


def _mark(links: DataFrame):
    return links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest id it is linked with, directly or through others.

    ``links`` names two ids (long) per row, in any order and with repeats.  A node that is the
    smallest of its component is in the result too.  Rows with a null, and nodes that are linked
    with themselves only, are left out.
    """
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
    links = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = _mark(links)
    while True:
        links = stage(_small_star(_large_star(links)), "links")
        before, mark = mark, _mark(links)
        if mark == before:
            break
    low = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(low)
