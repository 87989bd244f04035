"""Typed table creation, the stored sales report, clustering and the nightly run."""

from __future__ import annotations

import pytest

from starmart import schemas
from starmart.defaults import AS_OF
from starmart.plans import incremental, reports, tables, warehouse
from starmart.sources.store import TableStore, read_sources, read_star
from oracle import normalized


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_create_only_if_absent_with_descriptions(spark, sf001, tmp_path):
    store = warehouse.warehouse_store(spark, str(tmp_path / "wh"), sf001)
    created = tables.create_tables(store)
    assert set(created) == set(schemas.MARTS)
    versions = {t: store.current_version(t) for t in schemas.WAREHOUSE_TABLES}
    assert tables.create_tables(store) == []
    assert versions == {t: store.current_version(t) for t in schemas.WAREHOUSE_TABLES}
    catalog = tables.table_catalog(store).collect()
    assert all(r.description for r in catalog)
    nullable = {(r.table_name, r.column_name) for r in catalog if r.nullable}
    assert nullable == {
        ("f_order", "order_completion_date"),
        ("craftsman_report_datamart", "median_time_order_completed"),
        ("customer_report_datamart", "median_time_order_completed"),
    }
    types = {(r.table_name, r.column_name): r.data_type for r in catalog}
    assert types[("craftsman_report_datamart", "avg_age_customer")] == "decimal(3,1)"
    assert types[("f_order", "load_dttm")] == "timestamp_ntz"


def test_stored_report_is_created_once_and_replaced(spark, sf001, tmp_path):
    star = read_star(spark, sf001)
    store = TableStore(spark, str(tmp_path / "views"))
    early = incremental.star_as_of_load(star, incremental.PREVIOUS_WATERMARK)
    assert tables.materialize_report(store, "orders_report", reports.orders_report(early, sort=False))
    assert not tables.materialize_report(store, "orders_report", reports.orders_report(star, sort=False))
    assert _rows(tables.read_orders_report(store)) == _rows(reports.orders_report(early))
    tables.refresh_report(store, "orders_report", reports.orders_report(star, sort=False))
    assert _rows(tables.read_orders_report(store)) == _rows(reports.orders_report(star))


def test_nightly_run_marts_equal_reports_over_loaded_star(spark, sf001, tmp_path):
    store = warehouse.warehouse_store(spark, str(tmp_path / "nightly"), sf001)
    tables.nightly_run(spark, store, read_sources(spark, sf001), as_of=AS_OF)
    star = {t: store.read(t) for t in warehouse.STAR_TABLES}
    for spec in (incremental.CRAFTSMAN_MART, incremental.CUSTOMER_MART):
        cols = [c for c in spec.schema.fieldNames() if c != "id"]
        assert _rows(store.read(spec.mart).select(*cols)) == _rows(spec.build(star, AS_OF))
        assert store.read(spec.log).count() == 1
    assert _rows(tables.read_orders_report(store)) == _rows(reports.orders_report(star))


def test_clustering_keeps_rows_and_narrows_changed_reads(spark, sf001):
    summary = {r.table_name: r for r in tables.run_cluster_by_load_time(spark, sf001).collect()}
    star = read_star(spark, sf001)
    for table, df in star.items():
        assert summary[table].rows == df.count()
        assert summary[table].files_changed_since <= summary[table].files
    assert summary["f_order"].files_changed_since < summary["f_order"].files


def test_empty_report_leaves_readers_on_the_stored_one(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "reports"))
    tables.materialize_report(store, "totals", spark.range(3))
    with pytest.raises(RuntimeError):
        tables.refresh_report(store, "totals", spark.range(0))
    assert store.read("totals").count() == 3


def test_loads_keep_column_descriptions(spark, data_root):
    store = warehouse.prepared_load(spark, str(data_root / "odd"), "descriptions").store
    for table in warehouse.STAR_TABLES:
        # The order fact has a folder per month, whose name Spark reads as one more column.
        stored = spark.read.parquet(store.version_path(table, store.current_version(table))).drop("month").schema
        assert {f.name: f.metadata for f in stored} == {f.name: f.metadata for f in schemas.STAR[table]}
        assert all(f.metadata.get("comment") for f in stored)
