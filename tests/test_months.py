"""Tables kept by month: only affected months are rewritten, all at once, and a run can be undone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.defaults import AS_OF, LOAD_TS, NEXT_AS_OF, NEXT_LOAD_TS, PREVIOUS_WATERMARK, REFRESH_TS
from starmart.operators import quality
from starmart.plans import incremental, reports, tables, warehouse
from starmart.sources.store import TableStore, read_next_sources, read_sources, read_star
from oracle import normalized

SPEC = incremental.CRAFTSMAN_MART


class Stopped(Exception):
    pass


def stop_after(name):
    def stop(step):
        if step == name:
            raise Stopped(step)

    return stop


def _rows(df, cols=None):
    return normalized([tuple(r) for r in df.select(*(cols or df.columns)).collect()])


def test_months_are_shared_between_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"))
    rows = spark.createDataFrame([(i, f"2023-{1 + i % 3:02d}", "a") for i in range(9)], "id long, m string, v string")
    store.write_months("t", rows, F.col("m"), "id", loaded=dt.datetime(2023, 1, 1))
    before = store.months("t")
    later = rows.where("m = '2023-02'").withColumn("v", F.lit("b"))
    base = store.current_version("t")
    hidden = store.write_months("t", later, F.col("m"), "id", base, ["2023-02", "2023-03"], publish=False, loaded=dt.datetime(2023, 5, 1))
    assert _rows(store.read("t")) == _rows(rows)
    store.publish({"t": hidden})
    assert _rows(store.read("t")) == _rows(later.unionByName(rows.where("m = '2023-01'")))
    after = store.months("t")
    assert after["2023-01"] == before["2023-01"] and set(after) == {"2023-01", "2023-02"}
    assert _rows(store.read("t", since=dt.datetime(2023, 2, 1))) == _rows(later)
    assert store.read("t", rows.schema, months=["2022-01"]).count() == 0
    with pytest.raises(ValueError):
        store.write_months("t", rows, F.col("m"), "id", hidden, ["2023-02"])
    assert store.current_version("t") == hidden


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_second_load_rewrites_its_months_only(spark, data_root, folder):
    folder = str(data_root / folder)
    first = warehouse.prepared_load(spark, folder, "months")
    before = first.store.months("f_order")
    with pytest.raises(Stopped):
        warehouse.load_warehouse(spark, first.store, read_next_sources(spark, folder), NEXT_LOAD_TS, on_step=stop_after("f_order"))
    assert first.store.months("f_order") == before
    second = warehouse.load_warehouse(spark, first.store, read_next_sources(spark, folder), NEXT_LOAD_TS)
    after, summary = second.store.months("f_order"), {r.report_period: r for r in warehouse.run_fact_partition_merge(spark, folder).collect()}
    assert set(after) == set(summary)
    for month, part in after.items():
        assert (part.get("folder") != before.get(month, {}).get("folder")) == summary[month].replaced
        assert part["rows"] == summary[month].orders
        assert summary[month].replaced == (summary[month].inserted + summary[month].matched > 0)
    both = warehouse.run_load_two_batches(spark, folder)
    assert _rows(second.facts(), warehouse.FACT_OUTPUT[:-1]) == _rows(both, warehouse.FACT_OUTPUT[:-1])


def test_mart_months_are_replaced_whole(spark, sf01):
    star = read_star(spark, sf01)
    arrived = star["f_order"].where(F.col("load_dttm") > F.lit(PREVIOUS_WATERMARK))
    early = {**star, "f_order": star["f_order"].where(F.col("load_dttm") <= F.lit(PREVIOUS_WATERMARK))}
    store = incremental.mart_store(spark, "whole-months")
    incremental.store_mart(store, SPEC, reports.craftsman_report(early))
    before, parts = store.read(SPEC.mart).cache(), store.months(SPEC.mart)
    months = incremental.rewrite_months(store, star, SPEC, arrived)
    after = store.read(SPEC.mart)
    assert _rows(after, schemas.CRAFTSMAN_REPORT.fieldNames()) == _rows(reports.craftsman_report(star))
    assert {m for m, p in store.months(SPEC.mart).items() if p != parts.get(m)} == set(months)
    assert months == sorted({r[0] for r in arrived.select(F.date_format("order_created_date", "yyyy-MM")).collect()})
    kept = before.join(after, ["craftsman_id", "report_period", "id"])
    assert kept.count() == before.count() and after.select("id").distinct().count() == after.count()
    assert incremental.rewrite_months(store, star, SPEC, arrived.limit(0)) == []
    job = incremental.run_mart_partition_rewrite(spark, sf01)
    assert _rows(job.where("replaced"), ["report_period"]) == _rows(after.where(F.col("report_period").isin(months)), ["report_period"])


def test_full_refresh_makes_all_ages_current(spark, sf001):
    star = read_star(spark, sf001)
    store = incremental.two_run_refresh(spark, sf001, SPEC)
    stored = store.read(SPEC.mart)
    # Made-up drift: one group has no orders in the star, another is missing from the mart.
    drifted = stored.where("id > 1").unionByName(stored.where("id = 2").withColumn("report_period", F.lit("1999-01")).withColumn("id", F.lit(10_000).cast("long")))
    store.write_months(SPEC.mart, drifted, F.col("report_period"), "id")
    ids = {(r.craftsman_id, r.report_period): r.id for r in store.read(SPEC.mart).collect()}
    logged = store.read(SPEC.log).count()
    with pytest.raises(Stopped):
        incremental.full_refresh(store, star, SPEC, REFRESH_TS, NEXT_AS_OF, on_step=stop_after("mart"))
    for runs in (1, 2):
        incremental.full_refresh(store, star, SPEC, REFRESH_TS, NEXT_AS_OF)
        mart = store.read(SPEC.mart)
        assert _rows(mart, schemas.CRAFTSMAN_REPORT.fieldNames()) == _rows(reports.craftsman_report(star, NEXT_AS_OF))
        new = {(r.craftsman_id, r.report_period): r.id for r in mart.collect()}
        assert len(set(new.values())) == len(new) and all(ids.get(k, v) == v for k, v in new.items())
        assert {v for k, v in new.items() if k not in ids}.isdisjoint(ids.values())
        assert store.read(SPEC.log).count() == logged + runs
        ids = new


def test_broken_mart_rows_are_refused(spark, sf001):
    star = read_star(spark, sf001)
    store = incremental.two_run_refresh(spark, sf001, SPEC)
    state = store.published()
    # Made up for this test: buyers so old that their mean age does not fit its column.
    old = {**star, "d_customer": star["d_customer"].withColumn("customer_birthday", F.lit(dt.date(1850, 1, 1))).withColumn("load_dttm", F.lit(LOAD_TS))}
    for refresh in (incremental.refresh_mart, incremental.full_refresh):
        with pytest.raises(incremental.MartRefused, match="avg_age_customer"):
            refresh(store, old, SPEC, REFRESH_TS)
    assert store.published() == state
    row = store.read(SPEC.mart).limit(1)
    faulty = row.unionByName(row).unionByName(row.withColumn("id", F.lit(None)).withColumn("craftsman_id", F.lit(5).cast("long")).withColumn("median_time_order_completed", F.lit(None)).withColumn("craftsman_name", F.lit(None)))
    found = {r.rule: (r.rows, r.broken_rows) for r in quality.mart_constraints(faulty, SPEC.schema, SPEC.entity).collect()}
    assert {k: v for k, v in found.items() if v[1]} == {"id": (3, 3), "group": (3, 2), "craftsman_name": (3, 1)}
    assert len(found) == len(SPEC.schema) - 1
    assert {(r.rows, r.broken_rows) for r in quality.mart_constraints(row.limit(0), SPEC.schema, SPEC.entity).collect()} == {(0, 0)}


def test_broken_load_publishes_nothing(spark, sf001, monkeypatch):
    store = warehouse.warehouse_store(spark, warehouse.new_run_dir(spark, "broken-load"), sf001)
    upsert = warehouse.upsert_order_fact
    monkeypatch.setattr(warehouse, "upsert_order_fact", lambda *a: upsert(*a).withColumn("order_status", F.lit(None).cast("string")))
    with pytest.raises(warehouse.LoadRefused) as info:
        warehouse.load_warehouse(spark, store, read_sources(spark, sf001), LOAD_TS)
    assert info.value.reason == "broken_star"
    assert all(store.current_version(t) == 0 for t in warehouse.STAR_TABLES)


def test_layout_lets_reads_skip_files(spark, sf001):
    summary = {r.table_name: r for r in tables.run_cluster_by_load_time(spark, sf001).collect()}
    assert len(summary) == 6
    store = warehouse.prepared_load(spark, sf001, "skip").store
    warehouse.load_warehouse(spark, store, read_next_sources(spark, sf001), NEXT_LOAD_TS)
    row = tables.changed_since(store, "f_order", LOAD_TS).first()
    assert 0 < row.files_changed_since < row.files and row.rows == store.read("f_order").count()


# -- undoing a run --------------------------------------------------------------------------


def _contents(store):
    found = {}
    for table in [*warehouse.STAR_TABLES, *schemas.MARTS, tables.ORDERS_REPORT_TABLE]:
        found[table] = _rows(store.read(table)) if store.exists(table) else None
    return found


@pytest.mark.parametrize("stop", [None, "stage", "f_order", "mart"])
def test_undone_run_leaves_no_trace(spark, sf001, monkeypatch, stop):
    store = warehouse.warehouse_store(spark, warehouse.new_run_dir(spark, "undo"), sf001)
    before = _contents(store)
    if stop == "mart":
        refresh = incremental.refresh_mart
        monkeypatch.setattr(incremental, "refresh_mart", lambda *a: refresh(*a, on_step=stop_after("mart")))
    elif stop:
        load = warehouse.load_warehouse
        monkeypatch.setattr(warehouse, "load_warehouse", lambda *a: load(*a, on_step=stop_after(stop)))
    run = lambda: tables.nightly_run(spark, store, read_sources(spark, sf001), LOAD_TS, REFRESH_TS, AS_OF)
    if stop:
        with pytest.raises(Stopped):
            run()
        monkeypatch.undo()
    else:
        run()
        assert _contents(store) != before
    assert tables.roll_back_run(store) == LOAD_TS
    assert _contents(store) == before
    with pytest.raises(LookupError):
        tables.roll_back_run(store)
    # The faulty load's own time is free again, also for another batch.
    got = warehouse.load_warehouse(spark, store, read_next_sources(spark, sf001), LOAD_TS).facts()
    clean = warehouse.warehouse_store(spark, warehouse.new_run_dir(spark, "clean"), sf001)
    assert _rows(got) == _rows(warehouse.load_warehouse(spark, clean, read_next_sources(spark, sf001), LOAD_TS).facts())
