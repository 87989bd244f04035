"""Keep orders whose catalogue entry, seller or buyer is missing until a later batch brings it.

The conforming joins drop such orders, and no later batch need send them again.
After a load, its orphans are stored as sent, with what each one lacks, together with the seller or
buyer that an order of the third system did have.  The next batch's extracts are searched
for the missing rows.  Complete orders join that batch's load, under its rules; an
order that the batch sends itself is loaded in its newer version.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.defaults import LOAD_TS, NEXT_LOAD_TS
from starmart.plans import warehouse
from starmart.session import stage
from starmart.sources import conform
from starmart.sources.store import TableStore, read_next_sources, read_sources

Sources = dict[str, DataFrame]

#: What an order can lack: the reason, the extract that should hold it, and its key there.
LOOKUPS = {
    "craft_market_orders_customers": [("no_catalogue", "craft_market_masters_products", ["product_id", "craftsman_id"])],
    "craft_market_orders": [("no_seller", "craft_market_craftsmans", ["craftsman_id"]), ("no_buyer", "craft_market_customers", ["customer_id"])],
    "craft_products_orders": [("no_buyer", "external_customers", ["customer_id"])],
}
ORDER_TABLES = ["craft_market_wide", *LOOKUPS]
_MISSING = T.StructField("missing", T.ArrayType(T.StringType()))


def _waiting(table: str) -> str:
    return f"waiting_{table}"


def missing_rows(orders: DataFrame, sources: Sources, table: str) -> DataFrame:
    """``orders`` of an extract with the reasons why the lookups in ``sources`` don't complete them."""
    marked, absent = orders, []
    for reason, lookup, keys in LOOKUPS[table]:
        ids = sources[lookup].select(*keys).distinct().withColumn(f"_{reason}", F.lit(True))
        marked = marked.join(ids, keys, "left")
        absent.append(F.when(F.col(f"_{reason}").isNull(), F.lit(reason)))
    return marked.select(*orders.columns, F.array_compact(F.array(*absent)).alias("_absent"))


def _orphans(sources: Sources, table: str) -> DataFrame:
    return missing_rows(sources[table], sources, table).where(F.size("_absent") > 0).withColumnRenamed("_absent", "missing")


def read_waiting(store: TableStore, table: str) -> DataFrame:
    return store.read_or_empty(_waiting(table), schemas.struct([*schemas.SOURCES[table].fields, _MISSING]))


def _read_known(store: TableStore, lookup: str) -> DataFrame:
    return store.read_or_empty(_waiting(lookup), schemas.SOURCES[lookup])


def _still_waiting(store: TableStore, sources: Sources, table: str) -> DataFrame:
    """Waiting orders with ``_absent``: what the new extracts don't hold of the things they lack."""
    waiting = read_waiting(store, table)
    found = missing_rows(waiting, sources, table)
    return found.withColumn("_absent", F.array_intersect("missing", "_absent"))


def _sent_orders(sources: Sources) -> DataFrame:
    return reduce(DataFrame.union, [sources[t].select("order_id") for t in ORDER_TABLES]).distinct()


def _completed_lookup(store: TableStore, sources: Sources, lookup: str) -> DataFrame:
    """The new extract, and the stored rows of sellers or buyers that it doesn't hold."""
    new = sources[lookup].select(*schemas.SOURCES[lookup].fieldNames())
    if lookup not in ("craft_market_craftsmans", "craft_market_customers"):
        return new
    key = "craftsman_id" if lookup == "craft_market_craftsmans" else "customer_id"
    return new.unionByName(_read_known(store, lookup).join(new.select(key).distinct(), key, "left_anti"))


def recovered_orders(store: TableStore, sources: Sources) -> DataFrame:
    """Waiting orders that the extracts of a new batch complete and don't send themselves, conformed."""
    sent, found = _sent_orders(sources), dict(sources)
    for table, lookups in LOOKUPS.items():
        ready = _still_waiting(store, sources, table).where(F.size("_absent") == 0)
        found[table] = ready.join(sent, "order_id", "left_anti").select(*schemas.SOURCES[table].fieldNames())
        found |= {lookup: _completed_lookup(store, sources, lookup) for _, lookup, _ in lookups}
    # The first system's orders are never incomplete.
    return reduce(DataFrame.unionByName, conform.conform_all(found)[1:])


def recovery_report(store: TableStore, sources: Sources) -> DataFrame:
    """Waiting rows per order and missing thing, and how many of them the new extracts complete."""
    parts = []
    for table in LOOKUPS:
        rows = _still_waiting(store, sources, table).select("order_id", "_absent", F.explode("missing").alias("reason"))
        parts.append(
            rows.groupBy("order_id", "reason")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.array_contains("_absent", F.col("reason"))).alias("found_rows"))
            .select(F.lit(table).alias("source_table"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def keep_waiting(store: TableStore, sources: Sources) -> None:
    """After a load of ``sources``, store its orphans and the earlier ones that still lack something."""
    versions, sent = {}, _sent_orders(sources)
    for table, lookups in LOOKUPS.items():
        earlier = _still_waiting(store, sources, table).where(F.size("_absent") > 0)
        # What this batch did bring is kept below, so the order lacks less from now on.
        earlier = earlier.withColumn("missing", F.col("_absent")).drop("_absent")
        waiting = earlier.join(sent, "order_id", "left_anti").unionByName(_orphans(sources, table))
        versions[_waiting(table)] = store.write(_waiting(table), waiting, publish=False)
        if len(lookups) > 1:
            stored = store.read(_waiting(table), version=versions[_waiting(table)])
            for _, lookup, keys in lookups:
                known = _completed_lookup(store, sources, lookup).join(stored.select(*keys).distinct(), keys, "left_semi")
                versions[_waiting(lookup)] = store.write(_waiting(lookup), known, publish=False)
    store.publish(versions)


def load_with_waiting(spark: SparkSession, store: TableStore, sources: Sources, load_ts: dt.datetime) -> warehouse.LoadOutcome:
    """Load a batch together with the waiting orders that it completes, and store what still waits."""
    batch = conform.union_sources(sources).unionByName(recovered_orders(store, sources))
    outcome = warehouse.load_warehouse(spark, store, None, load_ts, conformed=stage(batch, "with-waiting"))
    keep_waiting(store, sources)
    return outcome


def run_recover_orphan_orders(
    spark: SparkSession, folder: str, first_ts: dt.datetime = LOAD_TS, second_ts: dt.datetime = NEXT_LOAD_TS
) -> DataFrame:
    """Load two batches, keeping the first one's orphans; which of them the second one completes."""
    store = warehouse.prepared_load(spark, folder, "waiting", first_ts).store
    keep_waiting(store, read_sources(spark, folder))
    following = read_next_sources(spark, folder)
    report = stage(recovery_report(store, following), "recovery")
    load_with_waiting(spark, store, following, second_ts)
    return report
