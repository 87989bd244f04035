"""Follow quarantined orders through later batches, so that none is forgotten.

A load sets rule-breaking rows aside and goes on.  Orders that no other row of
the batch brought into the warehouse are kept open here, with their reasons.
Each later batch closes those that it sends without a fault; the others stay open,
with the newest reasons known.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import quality
from starmart.session import new_run_dir, stage
from starmart.sources import conform
from starmart.sources.store import TableStore, read_next_sources, read_sources

OPEN_TABLE = "open_quarantine"
_OPEN = "order_id long, reasons array<string>"


class FollowUp(NamedTuple):
    """What a batch did for quarantined orders; both frames have ``order_id``, ``reasons`` and ``outcome``."""

    #: Orders with faulty rows in this batch that another of its rows loaded all the same.
    loaded: DataFrame
    #: Orders left open by earlier batches: ``corrected``, ``faulty_again`` or ``waiting``.
    reviewed: DataFrame


def judged_orders(classified: DataFrame) -> DataFrame:
    """Per order of a batch: its rows' distinct reasons in order, and whether any row is free of them.

    Rows without an order id can't be followed and are left out.
    """
    reason = F.explode_outer("_reasons").alias("reason")
    return (
        classified.where("order_id is not null").select("order_id", reason).groupBy("order_id")
        .agg(F.array_sort(F.collect_set("reason")).alias("reasons"), F.bool_or(F.col("reason").isNull()).alias("clean"))
    )


def follow_up(store: TableStore, classified: DataFrame) -> FollowUp:
    """Review open orders by a batch with its broken rules, and store which are open from now on.

    To be called once per batch.  An order that was open before is reported under ``reviewed`` only.
    """
    judged = stage(judged_orders(classified), "judged")
    still_open = store.read_or_empty(OPEN_TABLE, store.spark.createDataFrame([], _OPEN).schema)
    outcome = F.when(F.col("clean"), "corrected").when(~F.col("clean"), "faulty_again").otherwise("waiting")
    reviewed = stage(still_open.join(judged.select("order_id", "clean"), "order_id", "left").select("order_id", "reasons", outcome.alias("outcome")), "reviewed")
    faulty = judged.where(F.size("reasons") > 0)
    loaded = faulty.where("clean").join(reviewed, "order_id", "left_anti").select("order_id", "reasons", F.lit("loaded").alias("outcome"))
    waiting = reviewed.where("outcome = 'waiting'").select("order_id", "reasons")
    store.write(OPEN_TABLE, waiting.unionByName(faulty.where("not clean").select("order_id", "reasons")))
    return FollowUp(loaded, reviewed)


def run_follow_up_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """What became of the orders that the batch in ``folder`` had quarantined, once the next batch was there."""
    store = TableStore(spark, new_run_dir(spark, "follow-up"))
    first, following = (quality.classify_batch(conform.all_orders(s)) for s in (read_sources(spark, folder), read_next_sources(spark, folder)))
    loaded = follow_up(store, first).loaded
    return loaded.unionByName(follow_up(store, following).reviewed)
