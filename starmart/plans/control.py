"""Account for every order row that the four systems sent.

Each source row is traced through conforming, quarantine and the load into the order fact.  A conformed
row holds all columns of the source row behind it, so digests of the rows connect the steps, and identical
rows are traced once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.defaults import LOAD_TS
from starmart.operators.merge import touched_rows
from starmart.plans import warehouse
from starmart.plans.waiting import ORDER_TABLES
from starmart.session import stage
from starmart.sources.conform import conform_all, row_digest
from starmart.sources.store import read_sources

_FACT = [c for c in warehouse.FACT_OUTPUT if c not in ("load_dttm", "is_new")]


def _digest(columns: list[str] = schemas.WIDE_COLUMNS) -> Column:
    """Half of a row's SHA-256, which is enough to tell rows apart and all that is shuffled of them."""
    return F.substring(row_digest(columns), 1, 16)


class RowsLost(Exception):
    """Accepted source rows did not reach the order fact."""


def control_totals(outcome: warehouse.LoadOutcome, sources: dict[str, DataFrame]) -> DataFrame:
    """Source rows and orders per order table and outcome: loaded, quarantined, orphan or missing."""
    star = outcome.star()
    facts = warehouse.facts_with_natural_keys(touched_rows(star["f_order"], outcome.load_ts), star, 0)
    loaded = facts.select(_digest(_FACT).alias("fact"), F.lit(True).alias("loaded")).distinct()
    batch = outcome.store.read(warehouse.BATCH_TABLE, version=outcome.journal["steps"]["stage"])
    traced = batch.select(
        _digest().alias("row"), _digest(_FACT).alias("fact"), (F.size("_reasons") == 0).alias("clean")
    ).join(loaded, "fact", "left")
    traced = stage(traced.select("row", "clean", (F.col("clean") & F.col("loaded").isNotNull()).alias("loaded")), "traced")
    parts = []
    for table, conformed in zip(ORDER_TABLES, conform_all(sources)):
        columns = schemas.SOURCES[table].fieldNames()
        source = _digest(columns).alias("source")
        fate = (
            conformed.select(source, _digest().alias("row")).dropDuplicates(["row"]).join(traced, "row", "left")
            .groupBy("source").agg(F.bool_or(F.coalesce("clean", F.lit(True))).alias("clean"), F.bool_or("loaded").alias("loaded"))
        )
        result = (
            F.when(F.col("clean").isNull(), "orphan").when(~F.col("clean"), "quarantined").when(F.col("loaded"), "loaded").otherwise("missing")
        )
        rows = sources[table].groupBy(source, "order_id").agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            rows.join(fate, "source", "left").groupBy(result.alias("outcome"), "order_id").agg(F.sum("n").alias("n"))
            .groupBy("outcome").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("orders"))
            .select(F.lit(table).alias("source_table"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def run_batch_control_totals(spark: SparkSession, folder: str, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Load the batch in ``folder`` and account for its order rows; raises :class:`RowsLost` if any is missing."""
    outcome = warehouse.prepared_load(spark, folder, "control-totals", load_ts)
    totals = stage(control_totals(outcome, read_sources(spark, folder)), "control-totals")
    lost = totals.where("outcome = 'missing'").collect()
    if lost:
        raise RowsLost(", ".join(f"{r.rows} rows of {r.source_table}" for r in lost))
    return totals
