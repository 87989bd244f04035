"""Incremental refreshes end equal to a full rebuild, with stable ids and one log row per run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.defaults import PREVIOUS_WATERMARK, REFRESH_TS
from starmart.plans import incremental
from starmart.sources.store import read_star
from oracle import normalized


def _rows(df, cols):
    return normalized([tuple(r) for r in df.select(*cols).collect()])


def _assert_mart_equals_rebuild(mart, star, spec):
    cols = [c for c in spec.schema.fieldNames() if c != "id"]
    rebuilt = spec.build(star)
    assert _rows(mart, cols) == _rows(rebuilt, cols)
    assert mart.select("id").distinct().count() == mart.count()
    assert mart.where(F.col("id").isNull()).count() == 0


@pytest.mark.parametrize("spec", [incremental.CRAFTSMAN_MART, incremental.CUSTOMER_MART], ids=lambda s: s.mart)
def test_two_runs_equal_rebuild(spark, sf001, spec):
    store = incremental.two_run_refresh(spark, sf001, spec)
    star = read_star(spark, sf001)
    _assert_mart_equals_rebuild(store.read(spec.mart), star, spec)
    log = store.read(spec.log).orderBy("id").collect()
    assert len(log) == 2
    assert log[0]["load_dttm"] <= log[1]["load_dttm"]


def test_ids_survive_second_run(spark, sf001):
    spec = incremental.CRAFTSMAN_MART
    star = read_star(spark, sf001)
    store = incremental.mart_store(spark, "ids")
    incremental.refresh_mart(store, incremental.star_as_of_load(star, PREVIOUS_WATERMARK), spec, PREVIOUS_WATERMARK)
    first = {(r["craftsman_id"], r["report_period"]): r["id"] for r in store.read(spec.mart).collect()}
    incremental.refresh_mart(store, star, spec, REFRESH_TS)
    second = {(r["craftsman_id"], r["report_period"]): r["id"] for r in store.read(spec.mart).collect()}
    assert all(second[k] == v for k, v in first.items())
    assert len(set(second.values())) == len(second)


def test_empty_delta_logs_run_time_and_keeps_mart(spark, sf001):
    spec = incremental.CRAFTSMAN_MART
    star = read_star(spark, sf001)
    store = incremental.mart_store(spark, "empty-delta")
    incremental.refresh_mart(store, star, spec, REFRESH_TS)
    before = _rows(store.read(spec.mart), spec.schema.fieldNames())
    later = dt.datetime(2024, 2, 1)
    result = incremental.refresh_mart(store, star, spec, later)
    assert result.changed_orders == 0
    assert result.watermark_out == later
    assert _rows(store.read(spec.mart), spec.schema.fieldNames()) == before


def test_restart_after_mart_write_converges(spark, sf001):
    mart = incremental.run_refresh_restart_after_failure(spark, sf001)
    _assert_mart_equals_rebuild(mart, read_star(spark, sf001), incremental.CRAFTSMAN_MART)


def test_monthly_replay_equals_rebuild(spark, sf001):
    spec = incremental.CRAFTSMAN_MART
    star = read_star(spark, sf001)
    store = incremental.mart_store(spark, "replay-test")
    ids = {}
    for cutoff in incremental.monthly_cutoffs():
        incremental.refresh_mart(store, incremental.star_as_of_load(star, cutoff), spec, cutoff)
        now = {(r["craftsman_id"], r["report_period"]): r["id"] for r in store.read(spec.mart).collect()}
        assert all(now[k] == v for k, v in ids.items())
        ids = now
    _assert_mart_equals_rebuild(store.read(spec.mart), star, spec)
    log = [r["load_dttm"] for r in store.read(spec.log).orderBy("id").collect()]
    assert len(log) == 13 and log == sorted(log)


def test_stamp_equal_to_watermark_is_not_a_change(spark, sf001):
    star = read_star(spark, sf001)
    newest = star["f_order"].agg(F.max("load_dttm")).first()[0]
    delta = incremental.detect_changes(star, newest, incremental.CRAFTSMAN_MART.dimensions)
    assert delta.where(F.col("order_changed")).count() == 0


def test_change_filter_reaches_the_scan(spark, sf001):
    star = read_star(spark, sf001)
    for dim, key in (("d_craftsman", "craftsman_id"), ("d_customer", "customer_id"), ("d_product", "product_id")):
        plan = incremental.changed_ids(star[dim], key, PREVIOUS_WATERMARK)._jdf.queryExecution().executedPlan().toString()
        assert "PushedFilters: [IsNotNull(load_dttm), GreaterThan(load_dttm" in plan


def test_reconciliation_finds_drift(spark, sf001):
    spec = incremental.CRAFTSMAN_MART
    star = read_star(spark, sf001)
    store = incremental.two_run_refresh(spark, sf001, spec)
    mart = store.read(spec.mart)
    clean = incremental.mart_reconciliation(mart, star, spec).first()
    assert (clean.differing, clean.missing, clean.extra) == (0, 0, 0)
    assert clean.matching == clean.stored_rows == clean.rebuilt_rows
    # Made-up drift: one group's count altered, one group dropped.
    first = mart.orderBy("id").first()
    drifted = mart.where(F.col("id") != first.id).unionByName(
        mart.where(F.col("id") == first.id).withColumn("count_order", F.col("count_order") + 1)
    ).where(F.col("id") != mart.orderBy(F.col("id").desc()).first().id)
    row = incremental.mart_reconciliation(drifted, star, spec).first()
    assert (row.differing, row.missing, row.extra) == (1, 1, 0)


def test_first_mart_joins_nothing_and_numbers_every_group(spark, sf001, monkeypatch):
    star, spec = read_star(spark, sf001), incremental.CUSTOMER_MART
    recomputed = spec.build(star)
    monkeypatch.setattr(incremental, "apply_mart_delta", None)  # only a stored mart is compared with new rows
    store = incremental.mart_store(spark, "first-mart")
    incremental.store_mart(store, spec, recomputed)
    mart = store.read(spec.mart)
    assert sorted(r.id for r in mart.select("id").collect()) == list(range(1, recomputed.count() + 1))
    assert mart.drop("id").exceptAll(recomputed.select(*mart.drop("id").columns)).count() == 0
