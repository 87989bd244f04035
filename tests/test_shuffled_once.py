"""Large tables are shuffled no more often than their results need."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart import schemas
from starmart.operators.merge import assign_surrogate_keys, merge_upsert
from starmart.plans import control, incremental, reports, warehouse

DAY, STAMP = dt.date(2023, 5, 1), dt.datetime(2023, 6, 1)


@pytest.fixture
def large(spark):
    """Joins as they are planned for tables that are too large to broadcast."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def _shuffles(df, column: str) -> int:
    """How many exchanges of the plan carry ``column``."""
    formatted = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    nodes = [node for node in formatted.split("\n\n") if ") Exchange" in node]
    return sum(f"{column}#" in node for node in nodes)


def test_rows_that_meet_in_ranges_merge_as_in_a_join(large):
    stored = [(1, 5, DAY, "created", STAMP), (2, 5, DAY, "created", STAMP), (3, None, DAY, "created", STAMP), (4, 6, DAY, "done", STAMP)]
    target = large.createDataFrame(stored, "id long, key long, day date, status string, load_dttm timestamp_ntz")
    source = large.createDataFrame([(5, DAY, None), (None, DAY, "done"), (7, DAY, "done"), (6, DAY, "done")], "key long, day date, status string")

    def merged(**options):
        now = dt.datetime(2024, 1, 1)
        return merge_upsert(target, source, ["key", "day"], ["status"], "id", now, 4, target.columns, **options)

    for stamp in ("touched", "changed"):
        rows = merged(stamp=stamp, gather_by=["day", "key"])
        assert _shuffles(rows, "load_dttm") == 1
        assert sorted(map(repr, rows.collect())) == sorted(map(repr, merged(stamp=stamp).collect()))
        assert rows.count() == 6


def test_orders_are_shuffled_for_buyer_and_catalogue_entry_only(large):
    star = {t: large.createDataFrame([], schemas.STAR[t]) for t in warehouse.STAR_TABLES}
    assert _shuffles(warehouse.facts_with_natural_keys(star["f_order"], star, 0), "order_created_date") == 2


def test_ids_need_no_shuffle_after_the_ranges(large):
    rows = assign_surrogate_keys(large.range(50).selectExpr("50 - id as key"), ["key"], 7, "id", num_partitions=4)
    assert _shuffles(rows, "key") == 0
    assert sorted(map(tuple, rows.collect())) == [(k, k + 7) for k in range(1, 51)]


def test_mart_values_are_shuffled_once(large):
    spec = incremental.CUSTOMER_MART
    mart = large.createDataFrame([], spec.schema)
    assert _shuffles(incremental.apply_mart_delta(mart, mart.drop("id"), spec), "customer_spending") == 1
    star = {t: large.createDataFrame([], schemas.STAR[t]) for t in warehouse.STAR_TABLES}
    assert _shuffles(incremental.mart_reconciliation(mart, star, spec), "customer_spending") == 0


def test_orders_meet_their_buyer_in_the_shuffle_that_sums_them_up(large):
    star = {t: large.createDataFrame([], schemas.STAR[t]) for t in warehouse.STAR_TABLES}
    assert _shuffles(reports.customer_report(star), "product_price") == 2  # by product, and by buyer
    assert _shuffles(reports.customer_report(star), "buf") == 0


def test_rows_are_traced_by_short_digests(large):
    assert large.range(1).select(control._digest(["id"]).alias("d")).first().d[16:] == b""
