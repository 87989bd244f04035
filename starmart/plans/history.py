"""Every past version of warehouse rows, which loads overwrite in place.

A history is a list of starts: the row's id, its attributes and the load time from which they
hold.  After a load, only rows that it inserted or changed are added, as one more part of the
table; nothing stored is rewritten.  A version ends where the next one of its row starts, so numbers
and end times are worked out on reading, from the few versions of each row.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import schemas
from starmart.defaults import LOAD_TS, NEXT_LOAD_TS
from starmart.operators.merge import touched_rows
from starmart.plans import warehouse
from starmart.sources.store import TableStore, read_next_sources


def _history(table: str) -> str:
    return f"history_{table}"


def _starts(rows: DataFrame, table: str) -> DataFrame:
    return rows.select(schemas.STAR_ID[table], *schemas.UPDATED_ATTRIBUTES[table], F.col("load_dttm").alias("valid_from"))


def _add(store: TableStore, table: str, rows: DataFrame, label: str) -> None:
    """Store version starts as the part ``label`` beside all earlier parts."""
    name = _history(table)
    base, exists = store.current_version(name), store.exists(name)
    store.write_months(name, rows, F.lit(label), schemas.STAR_ID[table], base, [label] if exists else None)


def record_versions(outcome: warehouse.LoadOutcome, tables: list[str]) -> None:
    """Add the versions that a load started to the histories of ``tables``.

    A history begins with the rows as they stood before its first recorded load.  Recording a load
    again replaces its part.
    """
    store, before = outcome.store, outcome.base_star()
    for table in tables:
        id_col, attributes = schemas.STAR_ID[table], schemas.UPDATED_ATTRIBUTES[table]
        if not store.exists(_history(table)):
            _add(store, table, _starts(before[table], table), "first")
        touched = touched_rows(store.read(table, version=outcome.journal["steps"][table]), outcome.load_ts)
        old = before[table].select(id_col, F.struct(*attributes).alias("_old"))
        same = F.col("_old").isNotNull() & reduce(lambda a, b: a & b, [F.col(a).eqNullSafe(F.col(f"_old.{a}")) for a in attributes])
        started = touched.join(old, id_col, "left").where(~same)
        _add(store, table, _starts(started, table), outcome.load_ts.strftime("%Y%m%dT%H%M%S%f"))


def versions(store: TableStore, table: str) -> DataFrame:
    """All versions of a table's rows, numbered from 1, each with the time it held from and to."""
    id_col = schemas.STAR_ID[table]
    schema = schemas.struct([f for f in schemas.STAR[table] if f.name in (id_col, *schemas.UPDATED_ATTRIBUTES[table])] + [schemas.VALID_FROM])
    order = Window.partitionBy(id_col).orderBy("valid_from")
    return (
        store.read(_history(table), schema)
        .withColumn("version", F.row_number().over(order))
        .withColumn("valid_to", F.lead("valid_from").over(order))
    )


def _two_recorded_loads(
    spark: SparkSession, folder: str, tables: list[str], first_ts: dt.datetime, second_ts: dt.datetime
) -> warehouse.LoadOutcome:
    first = warehouse.prepared_load(spark, folder, "history", first_ts)
    record_versions(first, tables)
    second = warehouse.load_warehouse(spark, first.store, read_next_sources(spark, folder), second_ts)
    record_versions(second, tables)
    return second


def run_dimension_history(
    spark: SparkSession, folder: str, first_ts: dt.datetime = LOAD_TS, second_ts: dt.datetime = NEXT_LOAD_TS
) -> DataFrame:
    """Load two batches, recording all three dimensions; the history of the buyers."""
    loaded = _two_recorded_loads(spark, folder, warehouse.DIMENSIONS, first_ts, second_ts)
    keys = loaded.star()["d_customer"].select("customer_id", *schemas.NATURAL_KEYS["d_customer"])
    return versions(loaded.store, "d_customer").join(keys, "customer_id").select(
        "customer_id", *schemas.NATURAL_KEYS["d_customer"], *schemas.UPDATED_ATTRIBUTES["d_customer"], "version", "valid_from", "valid_to"
    )


def run_order_status_history(
    spark: SparkSession, folder: str, first_ts: dt.datetime = LOAD_TS, second_ts: dt.datetime = NEXT_LOAD_TS
) -> DataFrame:
    """Load two batches, recording the orders; every status they had, and where they fell back."""
    loaded = _two_recorded_loads(spark, folder, ["f_order"], first_ts, second_ts)
    star = loaded.star()
    names = star["f_order"].select("order_id", *schemas.NATURAL_KEYS["f_order"])
    for table in reversed(warehouse.DIMENSIONS):  # the largest first, while the rows are still narrow
        names = names.join(star[table].select(schemas.STAR_ID[table], *schemas.NATURAL_KEYS[table]), schemas.STAR_ID[table])
    rank = F.nullif(F.array_position(F.array(*map(F.lit, schemas.STATUSES)), F.col("order_status")), F.lit(0))
    earlier = Window.partitionBy("order_id").orderBy("version").rowsBetween(Window.unboundedPreceding, -1)
    return (
        versions(loaded.store, "f_order")
        .withColumn("regressed", F.coalesce(rank < F.max(rank).over(earlier), F.lit(False)))
        .join(names, "order_id")
        .select(
            "order_id", *[c for c in warehouse.FACT_OUTPUT[:7]], "order_created_date", "version", "order_status",
            "order_completion_date", "valid_from", "valid_to", "regressed",
        )
    )
