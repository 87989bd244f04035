"""Merge warehouse rows that stand for the same person, product or order.

Nothing stops a star from holding one natural key twice, for example after two
addresses came in one run; every report then counts such a seller or order
twice.  In each dimension, the row with the lowest id stays and takes the
attributes that were loaded last; facts of the others now refer to it.  That can
give two facts one key, so facts are merged in the same way afterwards.  All
four tables switch at once.  Only repeated keys are carried through the joins,
and only months with changed facts are written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.defaults import LOAD_TS, REPAIR_TS
from starmart.functions.scalar import month_label, ntz
from starmart.plans import warehouse
from starmart.session import stage
from starmart.sources.store import TableStore


def repeated_keys(rows: DataFrame, keys: list[str], id_col: str, attributes: list[str]) -> DataFrame:
    """Natural keys held twice or more: the lowest id, and the attributes of the row loaded last."""
    latest = F.max(F.struct("load_dttm", id_col, *attributes))
    found = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(id_col).alias("_kept"), latest.alias("_latest"))
    return found.where("_n > 1").drop("_n")


def merged_rows(rows: DataFrame, repeated: DataFrame, keys: list[str], id_col: str, attributes: list[str], repair_ts: dt.datetime) -> DataFrame:
    """``rows`` with one row per key; survivors are stamped with ``repair_ts``."""
    stays = F.col("_kept").isNull() | (F.col("_kept") == F.col(id_col))
    absorbed = F.col("_kept").isNotNull()
    new = {a: F.when(absorbed, F.col(f"_latest.{a}")).otherwise(F.col(a)) for a in attributes}
    new["load_dttm"] = F.when(absorbed, ntz(repair_ts)).otherwise(F.col("load_dttm"))
    return rows.join(repeated, keys, "left").where(stays).select(*[new.get(c, F.col(c)).alias(c) for c in rows.columns])


def merge_duplicate_keys(store: TableStore, repair_ts: dt.datetime) -> dict[str, int]:
    """Merge rows that share a natural key in all four star tables; returns the versions written.

    Stored marts still hold rows of sellers and buyers that are gone: refresh them in full afterwards.
    """
    versions, moved = {}, {}
    for table in warehouse.DIMENSIONS:
        keys, id_col, attributes = schemas.NATURAL_KEYS[table], schemas.STAR_ID[table], schemas.UPDATED_ATTRIBUTES[table]
        rows = store.read(table)
        repeated = stage(repeated_keys(rows, keys, id_col, attributes), "repeated")
        if repeated.limit(1).count() == 0:
            continue
        gone = rows.join(repeated, keys).where(F.col(id_col) != F.col("_kept"))
        moved[id_col] = stage(gone.select(id_col, F.col("_kept").alias(f"_{id_col}")), "moved")
        merged = merged_rows(rows, repeated, keys, id_col, attributes, repair_ts)
        versions[table] = store.write(table, merged, cluster_by="load_dttm", publish=False)

    def repointed(facts: DataFrame) -> DataFrame:
        """Facts that refer to kept rows only; ``_moved`` marks those that did not before."""
        changed = F.lit(False)
        for id_col, ids in moved.items():
            facts = facts.join(ids, id_col, "left").withColumn(id_col, F.coalesce(f"_{id_col}", id_col))
            changed = changed | F.col(f"_{id_col}").isNotNull()
        return facts.select(*schemas.F_ORDER.fieldNames(), changed.alias("_moved"))

    keys, attributes = schemas.NATURAL_KEYS["f_order"], schemas.UPDATED_ATTRIBUTES["f_order"]
    facts = repointed(store.read("f_order"))
    repeated = stage(repeated_keys(facts, keys, "order_id", attributes), "repeated-orders")
    month = month_label("order_created_date")
    changed = facts.where("_moved").select(month.alias("m")).union(repeated.select(month.alias("m")))
    months = sorted(r[0] for r in changed.distinct().collect())
    if months:
        base = store.current_version("f_order")
        by_month = store.months("f_order", base) is not None
        rows = repointed(store.read("f_order", months=months))
        merged = merged_rows(rows, repeated, keys, "order_id", attributes, repair_ts)
        stamp = F.when(F.col("_moved"), ntz(repair_ts)).otherwise(F.col("load_dttm"))
        merged = merged.withColumn("load_dttm", stamp).drop("_moved")
        versions["f_order"] = warehouse.write_facts(store, merged, base, months if by_month else None)
    if versions:
        store.publish(versions)
    return versions


def run_merge_duplicate_keys(
    spark: SparkSession, folder: str, load_ts: dt.datetime = LOAD_TS, repair_ts: dt.datetime = REPAIR_TS
) -> DataFrame:
    """Load the batch in ``folder``, merge duplicate keys, and return the order fact with natural keys."""
    store = warehouse.prepared_load(spark, folder, "merge-duplicates", load_ts).store
    merge_duplicate_keys(store, repair_ts)
    star = {t: store.read(t) for t in warehouse.STAR_TABLES}
    return warehouse.facts_with_natural_keys(star["f_order"], star, 0, ["customer_address"]).drop("is_new")
