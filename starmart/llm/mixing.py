"""Mix the sources of a corpus to target weights.

Temperature mixing raises each source's share of the tokens to a common exponent and normalises.
An exponent of 1 keeps the corpus as it is; one of 0 gives every source the same weight.  The
exponent is found by bisection: the smallest that keeps every source within a repetition limit, or
the one whose weights have a target entropy.  The budget is the smallest total with which no source
loses a document, so the mixture repeats small sources and drops nothing.

A source's documents lie in blocks.  It passes through all of them once per whole repetition, each
time in another order; the last, partial pass ends where the source's budget does.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from starmart.llm import subwords
from starmart.session import stage

BLOCK_TOKENS = 200_000
STEPS = 30  # halvings of the exponent's range


def _counter(tokenizer_path: str) -> Callable:
    """Puts the number of subword ids in place of each text, the last column; none for a null or empty text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subwords.load(tokenizer_path)
        for batch in batches:
            for part in subwords.slices(batch["text"]):
                rows = batch.slice(part.start, part.stop - part.start)
                _, first = subwords.encode(encoder, rows["text"])
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(np.diff(first), pa.int64())], [*rows.schema.names[:-1], "tokens"])

    return count


def bisect(fits: Callable[[float], bool]) -> float:
    """The smallest exponent from 0 to 1 that fits, if larger ones do too; 1 if none does."""
    low, high = 0.0, 1.0
    if fits(0.0):
        return 0.0
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def exponent(totals: DataFrame, max_repeats: float | None, entropy: float | None) -> float:
    """The exponent for sources with ``tokens`` each; entropy is in bits."""
    if (max_repeats is None) == (entropy is None):
        raise ValueError("name either a repetition limit or an entropy")
    if max_repeats is not None:
        # With the smallest budget that drops nothing, the largest source passes once and the
        # smallest (largest / smallest) ** (1 - exponent) times.
        low, high = totals.agg(F.min("tokens"), F.max("tokens")).first()
        return bisect(lambda a: (high / low) ** (1 - a) <= max_repeats) if low else 1.0

    def entropy_of(a: float) -> float:
        power = F.pow(F.col("tokens").cast("double"), F.lit(a))
        total, weighted = totals.agg(F.sum(power), F.sum(power * F.log2("tokens") * a)).first()
        return log2(total) - weighted / total if total else 0.0

    return bisect(lambda a: entropy_of(a) <= entropy)


def mix_sources(docs: DataFrame, max_repeats: float | None = 2.0, entropy: float | None = None, seed: int = 1, tokenizer_path: str | None = None) -> DataFrame:
    """``docs`` with small sources repeated, and three columns more that order the mixture.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; every other column is kept, whatever its name, but
    those three columns replace any of the same name.  Each row is in the result once at least.  ``mix_pass`` counts a source's passes from 0, ``mix_block`` is the
    block's place among all blocks of that pass (a hash to sort by), and ``mix_weight`` the source's target weight.  A
    null source is a source of its own.  Sources without any tokens pass once, with weight 0.  Tokens are
    the subword ids of the tokenizer, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    dealt_by = F.xxhash64("doc_id", "text", F.lit(seed))
    # The rows travel as one value, so that no name among their columns meets one used here.
    kept = [c for c in docs.columns if c not in ("mix_pass", "mix_block", "mix_weight")]
    docs = docs.select("doc_id", "text", "source", F.struct(*kept).alias("_row"))
    block = lambda dealt_by: F.pmod(dealt_by, F.greatest("_blocks", F.lit(1)))
    columns = StructType([docs.schema["source"]]).add("dealt_by", LongType()).add("tokens", LongType())
    counted = stage(docs.select("source", dealt_by.alias("dealt_by"), "text").mapInArrow(_counter(tokenizer_path), columns), "tokens")
    totals = stage(counted.groupBy("source").agg(F.sum("tokens").alias("tokens")), "sources")
    a = exponent(totals.where("tokens > 0"), max_repeats, entropy)
    power = F.pow(F.col("tokens").cast("double"), F.lit(a))
    total, most = totals.where("tokens > 0").agg(F.sum(power), F.max(F.col("tokens") / power)).first()
    weights = totals.select(
        F.col("source").alias("_source"),
        F.when(F.col("tokens") > 0, power / F.lit(total)).otherwise(0.0).alias("mix_weight"),
        F.when(F.col("tokens") > 0, F.greatest(F.lit(1.0), power * F.lit(most) / F.col("tokens"))).otherwise(1.0).alias("_passes"),
        F.ceil(F.col("tokens") / BLOCK_TOKENS).cast("long").alias("_blocks"),
        F.col("tokens").alias("_all"),
    )
    of_source = F.col("source").eqNullSafe(F.col("_source"))
    dealt = docs.join(weights, of_source).withColumn("_block", block(dealt_by))
    # The last pass takes whole blocks while the budget lasts, and its share of the next block.
    last = F.floor("_passes")
    order = F.xxhash64(F.lit(seed), last, "_source", "_block")
    sizes = counted.join(weights, of_source).withColumn("_block", block(F.col("dealt_by")))
    blocks = sizes.groupBy("_source", "_block").agg(F.sum("tokens").alias("_size"), F.first("_passes").alias("_passes"), F.first("_all").alias("_all"))
    earlier = Window.partitionBy("_source").orderBy(order, "_block").rowsBetween(Window.unboundedPreceding, -1)
    room = (F.col("_passes") - last) * F.col("_all") - F.coalesce(F.sum("_size").over(earlier), F.lit(0))
    blocks = blocks.select(F.col("_source").alias("_s"), F.col("_block").alias("_b"), (F.greatest(room, F.lit(0.0)) / F.greatest("_size", F.lit(1))).alias("_part"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit("last")), F.lit(1 << 30)) / float(1 << 30)
    passes = last + F.when(chance < F.col("_part"), 1).otherwise(0)
    return (
        dealt.join(blocks, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_block") == F.col("_b")))
        .withColumn("mix_pass", F.explode(F.sequence(F.lit(0).cast("long"), passes - 1)))
        .withColumn("mix_block", F.xxhash64(F.lit(seed), "mix_pass", "_source", "_block"))
        .select("_row.*", "mix_pass", "mix_block", "mix_weight")
    )
