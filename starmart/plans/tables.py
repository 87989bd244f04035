"""Warehouse table management: typed creation, the stored sales report, the
load-time layout, and the nightly run end to end, with a way back."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.defaults import AS_OF, LOAD_TS, NEXT_LOAD_TS, PREVIOUS_WATERMARK, REFRESH_TS
from starmart.functions.scalar import ntz
from starmart.plans import incremental, reports, warehouse
from starmart.session import new_run_dir, stage
from starmart.sources.store import TableStore, read_next_sources, read_sources, read_star

ORDERS_REPORT_TABLE = "orders_report"
_LATEST_RUN = "_runs/latest.json"


# -- typed creation -----------------------------------------------------------------------


def create_tables(store: TableStore, tables: dict[str, T.StructType] = schemas.WAREHOUSE_TABLES) -> list[str]:
    """Create each table that is absent as an empty, typed table; existing ones are untouched.

    Column descriptions travel in the field metadata, which Spark keeps in the
    Parquet footer.  Returns the names created.
    """
    created = []
    for name, schema in tables.items():
        if store.exists(name):
            continue
        store.write(name, store.spark.createDataFrame([], schema).coalesce(1))
        created.append(name)
    return created


def table_catalog(store: TableStore, tables: dict[str, T.StructType] = schemas.WAREHOUSE_TABLES) -> DataFrame:
    """One row per stored column: its type as stored, declared nullability and description.

    Parquet marks every column optional, so nullability is the declared one;
    the checks in ``operators.quality`` enforce it.
    """
    rows = []
    for name, declared in tables.items():
        stored = store.read(name, schema=None).schema
        declared_fields = {f.name: f for f in declared.fields}
        for field in stored.fields:
            d = declared_fields.get(field.name)
            comment = (field.metadata or {}).get("comment") or (d.metadata.get("comment") if d else None)
            rows.append(
                (name, field.name, field.dataType.simpleString(), bool(d.nullable) if d else True, comment)
            )
    return store.spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, nullable boolean, description string"
    )


def run_create_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the warehouse tables that are absent next to the star stored in ``folder``."""
    store = warehouse.warehouse_store(spark, new_run_dir(spark, "create"), folder)
    create_tables(store)
    create_tables(store)  # a second run changes nothing
    return table_catalog(store).drop("description")


# -- stored sales report ----------------------------------------------------------------------


def materialize_report(store: TableStore, name: str, compute: DataFrame) -> bool:
    """Store ``compute`` as ``name`` only if absent; returns whether it was created."""
    if store.exists(name):
        return False
    store.write(name, _with_rows(name, compute))
    return True


def refresh_report(store: TableStore, name: str, compute: DataFrame) -> int:
    """Recompute and replace the stored rows in full; readers switch versions atomically."""
    return store.write(name, _with_rows(name, compute))


def _with_rows(name: str, compute: DataFrame) -> DataFrame:
    """The computed report in one partition.  An empty one raises an error before readers can see it."""
    report = stage(compute, name)
    if report.limit(1).count() == 0:
        raise RuntimeError(f"report {name} came out empty; the stored one stays")
    return report.repartition(1)


def read_orders_report(store: TableStore) -> DataFrame:
    return store.read(ORDERS_REPORT_TABLE, schemas.ORDERS_REPORT).orderBy("total_money", "report_period")


def run_materialize_orders_report(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Create the stored sales report from the star as first loaded, then refresh it from the full star."""
    star = read_star(spark, folder)
    store = TableStore(spark, new_run_dir(spark, "orders-report"))
    earlier = incremental.star_as_of_load(star, PREVIOUS_WATERMARK)
    materialize_report(store, ORDERS_REPORT_TABLE, reports.orders_report(earlier, as_of, sort=False))
    materialize_report(store, ORDERS_REPORT_TABLE, reports.orders_report(star, as_of, sort=False))
    refresh_report(store, ORDERS_REPORT_TABLE, reports.orders_report(star, as_of, sort=False))
    return read_orders_report(store)


# -- load-time layout ----------------------------------------------------------------------------


def changed_since(store: TableStore, table: str, since: dt.datetime) -> DataFrame:
    """How many of a table's files a read of rows loaded after ``since`` opens, and how many rows they hold.

    Loads keep the order fact and the marts by month, each month with its newest load stamp, and
    gather dimension rows of one load in few files, whose statistics show what they hold.
    """
    per_file = lambda rows, *more: rows.groupBy(F.input_file_name().alias("file")).agg(*more)
    whole, opened = store.read(table), store.read(table, since=since)
    if "load_dttm" in whole.columns:
        changed = per_file(opened, F.max("load_dttm").alias("newest")).where(F.col("newest") > ntz(since))
    else:
        changed = per_file(opened, F.lit(True).alias("newest"))
    files = per_file(whole, F.count(F.lit(1)).alias("rows")).join(changed, "file", "left")
    opens = F.col("newest").isNotNull()
    return files.agg(
        F.count("file").alias("files"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.count_if(opens).alias("files_changed_since"),
        F.coalesce(F.sum(F.when(opens, F.col("rows"))), F.lit(0)).alias("rows_in_changed_files"),
    ).select(F.lit(table).alias("table_name"), "*")


def run_cluster_by_load_time(spark: SparkSession, folder: str, since: dt.datetime = PREVIOUS_WATERMARK) -> DataFrame:
    """Store star and marts as loads and refreshes do; report how many files a changed-since read opens."""
    store, star = TableStore(spark, new_run_dir(spark, "clustered")), read_star(spark, folder)
    for table in warehouse.DIMENSIONS:
        store.write(table, star[table], cluster_by="load_dttm")
    warehouse.write_facts(store, star["f_order"], 0, None, publish=True)
    star = {t: store.read(t) for t in star}
    for spec in (incremental.CRAFTSMAN_MART, incremental.CUSTOMER_MART):
        incremental.refresh_mart(store, incremental.star_as_of_load(star, since), spec, since)
        incremental.refresh_mart(store, star, spec, REFRESH_TS)
    tables = [*star, incremental.CRAFTSMAN_MART.mart, incremental.CUSTOMER_MART.mart]
    return reduce(DataFrame.unionByName, [changed_since(store, t, since) for t in tables])


# -- the nightly run ----------------------------------------------------------------------------


def nightly_run(
    spark: SparkSession,
    store: TableStore,
    sources: dict[str, DataFrame],
    load_ts: dt.datetime | None = None,
    now: dt.datetime | None = None,
    as_of: dt.date | None = None,
) -> None:
    """Load the batch, then refresh the seller and buyer marts and the stored sales report.

    All times default to the clock's (UTC), read once.  An earlier load that stopped midway is
    finished first, from the batch it staged.  ``roll_back_run`` undoes the whole run.
    """
    load_ts = load_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    now, as_of = now or load_ts, as_of or load_ts.date()
    if all(j["load_ts"] != load_ts.isoformat() for j in warehouse.stopped_loads(store)):
        warehouse.finish_stopped_load(spark, store)
    _start_run(store, load_ts)
    warehouse.load_warehouse(spark, store, sources, load_ts)
    star = {t: store.read(t) for t in warehouse.STAR_TABLES}
    incremental.refresh_mart(store, star, incremental.CRAFTSMAN_MART, now, as_of)
    incremental.refresh_mart(store, star, incremental.CUSTOMER_MART, now, as_of)
    compute = reports.orders_report(star, as_of, sort=False)
    if not materialize_report(store, ORDERS_REPORT_TABLE, compute):
        refresh_report(store, ORDERS_REPORT_TABLE, compute)


def _start_run(store: TableStore, load_ts: dt.datetime) -> None:
    """Note the state that readers see before a run, unless it is the rerun of a stopped one."""
    latest = store.get_json(_LATEST_RUN)
    if latest is None or latest["undone"] or latest["load_ts"] != load_ts.isoformat():
        store.put_json(_LATEST_RUN, {"load_ts": load_ts.isoformat(), "before": store.state(), "undone": False})


def roll_back_run(store: TableStore) -> dt.datetime:
    """Undo the latest nightly run, finished or stopped anywhere; returns its load time.

    Star, marts, load logs and the sales report go back to the state before the run in one switch.
    Its load no longer counts, so its time is free and it stops no other load.  The extracts aren't
    needed.  Undoing can itself stop and run again.
    """
    run = store.get_json(_LATEST_RUN)
    if run is None or run["undone"]:
        raise LookupError("there is no nightly run to undo")
    load_ts = dt.datetime.fromisoformat(run["load_ts"])
    later = [t for t in warehouse.loads_done(store) if t > load_ts]
    if later:
        raise RuntimeError(f"the loads of {', '.join(map(str, later))} came after that run and would be lost")
    store.restore(run["before"])
    warehouse.give_up_load(store, load_ts)
    store.put_json(_LATEST_RUN, {**run, "undone": True})
    return load_ts


def run_roll_back_load(spark: SparkSession, folder: str) -> DataFrame:
    """Undo a nightly run whose extracts prove faulty, then load the next batch: the final order fact."""
    store = warehouse.warehouse_store(spark, new_run_dir(spark, "roll-back"), folder)
    nightly_run(spark, store, read_sources(spark, folder), LOAD_TS, REFRESH_TS, AS_OF)
    roll_back_run(store)
    return warehouse.load_warehouse(spark, store, read_next_sources(spark, folder), NEXT_LOAD_TS).facts()


def run_load_and_refresh_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly run over the batch and star in ``folder``; returns the seller mart."""
    store = warehouse.warehouse_store(spark, new_run_dir(spark, "nightly"), folder)
    nightly_run(spark, store, read_sources(spark, folder), LOAD_TS, REFRESH_TS, AS_OF)
    mart = store.read(incremental.CRAFTSMAN_MART.mart)
    return mart.select(*schemas.CRAFTSMAN_REPORT.fieldNames())
