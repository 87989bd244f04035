"""Upserts with stable surrogate keys, written as joins.

A type 1 upsert of ``source`` into ``target`` on a natural key:

* target rows whose key equals a source key take the source's attributes and
  the load stamp (touched, changed or not);
* source keys with no target row become new rows with fresh ids;
* every other target row is kept as it is; nothing is deleted.

It is planned as a left outer join of the target to the source, plus an anti
join of the source to the target's keys.  The source is staged first, so the
planner knows its real size: when the batch is under the broadcast threshold
it is broadcast and the target is read once without a shuffle; when it is
larger, both sides are shuffled on the key.  Keys compare with ``=``, so
null keys never match (batch validation removes them beforehand).

A table that is stored in the order of some of its key columns needs a shuffle for
that anyway.  Its target and source rows meet in that same shuffle, and no join is needed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.scalar import ntz
from starmart.operators.quality import check_merge_cardinality
from starmart.session import stage


def assign_surrogate_keys(
    rows: DataFrame,
    order_by: list[str],
    start: int,
    id_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Give each row an id ``start + rank`` in ``order_by`` order (ranks from 1).

    A global ``row_number`` would run in a single task, and
    ``monotonically_increasing_id`` alone depends on partitioning.  Instead the rows
    are range-partitioned and sorted on the ordering columns and staged once with their
    partition's number and their place in it; each partition is counted (one number per partition
    reaches the driver), and an id is the partition's offset plus the row's
    place.  The result equals a global rank, so a rerun
    over the same rows gives the same ids, whatever the cluster layout.
    """
    spark = rows.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in order_by]
    # The generated number holds the partition's above 33 bits with the row's place, counted from 0.
    ranged = stage(rows.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "ranked")
    pid, place = F.shiftright("_at", 33).cast("int"), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    counts = {r["_pid"]: r["n"] for r in ranged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, acc = [], start
    for number in range(n):
        offsets.append(acc)
        acc += counts.get(number, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), pid + 1)
    return ranged.withColumn(id_col, offset + place + 1).drop("_at")


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest id in a table, 0 for an empty one (one scalar to the driver)."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    update_cols: list[str],
    id_col: str,
    load_ts: dt.datetime,
    id_start: int,
    columns: list[str],
    stamp_col: str = "load_dttm",
    stamp: str = "touched",
    gather_by: list[str] | None = None,
) -> DataFrame:
    """Type 1 upsert; returns the full new table plus ``is_new``.

    ``source`` holds ``keys + update_cols``, one attribute set per key.  New
    rows get ids after ``id_start`` in key order.  With ``stamp="touched"``
    every matched row takes the load stamp, changed or not; with
    ``stamp="changed"`` only matched rows whose attributes differ (null-safe)
    do, so an unchanged resend does not mark downstream groups as changed.

    ``gather_by`` names key columns by whose ranges the result comes out partitioned, ready to be written.
    """
    if stamp not in ("touched", "changed"):
        raise ValueError(f"unknown stamp mode {stamp!r}")
    load_stamp = ntz(load_ts)
    # Staged once: both joins below read it, and its real size lets the
    # planner broadcast it when small instead of shuffling the target.
    source = stage(source.select(*keys, *update_cols), "upsert-source")
    # The target is looked at only if the source repeats a key, which is rare.
    repeats = source.groupBy(*keys).count().where("count > 1").limit(1).count() > 0
    if repeats and check_merge_cardinality(target, source, keys).limit(1).count() > 0:
        raise ValueError(f"a target row would match two source rows on {keys}")
    # New keys are the batch keys no target row matches.  The target is
    # semi-joined to the (broadcast) batch keys first, so only matching target
    # rows, not every target key, reach the anti join.
    known = target.select(*keys).join(source.select(*keys), keys, "left_semi")
    new_keys = source.join(known, keys, "left_anti")
    inserted = assign_surrogate_keys(new_keys, keys, id_start, id_col).withColumn(stamp_col, load_stamp)
    inserted = inserted.select(*columns, F.lit(True).alias("is_new"))

    sent = source.select(*keys, F.struct(*update_cols).alias("_sent"))
    stored = target.select(*columns, F.lit(False).alias("is_new"))
    if gather_by:
        rows = _meet_in_ranges(stored.unionByName(inserted), sent, keys, gather_by)
    else:
        rows = stored.join(sent, keys, "left")
    restamp = F.col("_sent").isNotNull()
    updated: dict[str, Column] = {c: F.when(restamp, F.col(f"_sent.{c}")).otherwise(F.col(c)) for c in update_cols}
    if stamp == "changed":
        restamp &= ~F.struct(*update_cols).eqNullSafe(F.col("_sent"))
    updated[stamp_col] = F.when(restamp, load_stamp).otherwise(F.col(stamp_col))
    merged = rows.select(*[updated.get(c, F.col(c)).alias(c) for c in columns], "is_new")
    return merged if gather_by else merged.unionByName(inserted)


def _meet_in_ranges(rows: DataFrame, sent: DataFrame, keys: list[str], gather_by: list[str]) -> DataFrame:
    """``rows`` partitioned by ranges of ``gather_by``; those not ``is_new`` get the ``_sent`` of their key.

    Equal keys lie in one range, so a window over the keys finds them without another shuffle.
    """
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])  # others match nothing
    together = rows.unionByName(sent.where(complete), allowMissingColumns=True).repartitionByRange(*gather_by)
    found = F.max("_sent").over(Window.partitionBy(*keys))
    return together.withColumn("_sent", F.when(~F.col("is_new"), found)).where(F.col("is_new").isNotNull())


def keep_earlier_marks(
    merged: DataFrame, current: DataFrame, keys: list[str], update_cols: list[str], id_col: str, after_id: int,
    load_ts: dt.datetime, since: dt.datetime,
) -> DataFrame:
    """Give rows of a merge that is repeated with more source rows the ids and stamps they had before.

    ``merged`` has ``is_new``; ``current`` is the table that the earlier merges, from ``since`` on, left.
    Rows they inserted (ids above ``after_id``) are known by their natural key, all others by id.
    A row whose attributes are as they were keeps its stamp.
    """
    merged = stage(merged, "remerged")
    marks = current.where(F.col("load_dttm") >= ntz(since)).select(
        id_col, *keys, F.struct(*update_cols).alias("_was"), F.col("load_dttm").alias("_since")
    )
    inserted = marks.where(F.col(id_col) > after_id).withColumnRenamed(id_col, "_id")
    new = merged.where("is_new").join(inserted, keys, "left").withColumn(id_col, F.coalesce("_id", id_col)).drop("_id")
    old = merged.where("not is_new").join(marks.drop(*keys), id_col, "left")
    kept = (F.col("load_dttm") == ntz(load_ts)) & F.col("_was").eqNullSafe(F.struct(*update_cols))
    stamp = F.when(kept, F.col("_since")).otherwise(F.col("load_dttm"))
    return new.unionByName(old).withColumn("load_dttm", stamp).select(*merged.columns)


def touched_rows(table: DataFrame, load_ts: dt.datetime, stamp_col: str = "load_dttm") -> DataFrame:
    """Rows a load inserted or matched: those stamped with its time."""
    return table.where(F.col(stamp_col) == ntz(load_ts))
