"""Streams over feeds split into several files end equal to the batch jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators import quality
from starmart.plans import reports, warehouse
from starmart.sources import conform
from starmart.sources.store import TableStore, read_source, read_sources, read_star
from starmart.streaming import feeds, reports as stream_reports, staging
from starmart.streaming import warehouse as stream_warehouse
from oracle import normalized


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def _split(spark, df, path, files):
    # Same rows, spread over several files in a shuffled order, so the stream
    # sees them across micro-batches and out of order.
    df.orderBy(F.rand(11)).repartition(files).write.parquet(path)
    return path


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed_setup(request, spark, data_root, tmp_path_factory):
    folder = str(data_root / request.param)
    root = tmp_path_factory.mktemp(f"feeds-{request.param}")
    paths = {
        name: _split(spark, read_source(spark, folder, name), str(root / name), 3)
        for name in feeds.ORDER_FEEDS
    }
    return folder, paths, root


def test_ingest_equals_union(spark, feed_setup):
    folder, paths, root = feed_setup
    query = staging.start_ingest(
        spark, paths, feeds.reference_data(spark, folder), str(root / "staged"), str(root / "ck"),
        max_files_per_trigger=1,
    )
    query.awaitTermination()
    staged = staging.read_staged(spark, str(root / "staged"))
    assert _rows(staged) == _rows(conform.union_sources(read_sources(spark, folder)))


def test_restart_stages_every_row_once(spark, feed_setup):
    folder, paths, root = feed_setup
    staged = staging.ingest_with_restart(
        spark, paths, feeds.reference_data(spark, folder), str(root / "restart"), batches_before_stop=2
    )
    assert _rows(staged) == _rows(conform.union_sources(read_sources(spark, folder)))


def test_quarantine_stream_equals_row_rules(spark, feed_setup):
    folder, paths, root = feed_setup
    run = str(root / "quarantine")
    staging.start_quarantine(
        spark, paths, feeds.reference_data(spark, folder), run, max_files_per_trigger=1
    ).awaitTermination()
    expected = quality.quarantine_rows(
        quality.classify_batch(conform.union_sources(read_sources(spark, folder)))
    ).where(F.col("reason") != "conflict")
    assert _rows(staging.quarantine_summary(spark, run)) == _rows(expected)


def test_upsert_stream_equals_batch_load(spark, feed_setup):
    folder, paths, root = feed_setup
    run = str(root / "upsert")
    store = warehouse.warehouse_store(spark, f"{run}/tables", folder)
    stream_warehouse.start_upsert(
        spark, paths, feeds.reference_data(spark, folder), store, run, max_files_per_trigger=2
    ).awaitTermination()
    star = {t: store.read(t) for t in warehouse.STAR_TABLES}
    got = warehouse.facts_with_natural_keys(star["f_order"], star, 0).select(*stream_warehouse.FACT_COLUMNS)
    expected = warehouse.prepared_load(spark, folder, "batch-ref").facts().select(*stream_warehouse.FACT_COLUMNS)
    assert _rows(got) == _rows(expected)


@pytest.fixture(scope="module")
def fact_feed(spark, data_root, tmp_path_factory):
    folder = str(data_root / "sf0.001")
    root = tmp_path_factory.mktemp("fact-feed")
    star = read_star(spark, folder)
    path = _split(spark, star["f_order"], str(root / "f_order"), 4)
    return folder, star, path, root


def test_sales_stream_equals_report(spark, fact_feed):
    folder, star, path, root = fact_feed
    store = TableStore(spark, str(root / "sales"))
    stream_reports.start_sales_by_month(
        spark, path, star, store, str(root / "sales-ck"), max_files_per_trigger=1
    ).awaitTermination()
    got = stream_reports.report_from_histogram(store.read(stream_reports.HISTOGRAM_TABLE, schema=None))
    assert _rows(got) == _rows(reports.orders_report(star))


def test_mart_stream_equals_report(spark, fact_feed):
    folder, star, path, root = fact_feed
    store = TableStore(spark, str(root / "mart"))
    stream_reports.start_craftsman_mart(
        spark, path, star, store, str(root / "mart-run"), max_files_per_trigger=1
    ).awaitTermination()
    mart = store.read("craftsman_report_datamart")
    assert mart.select("id").distinct().count() == mart.count()
    cols = schemas.CRAFTSMAN_REPORT.fieldNames()
    assert _rows(mart.select(*cols)) == _rows(reports.craftsman_report(star))


def test_upsert_stream_restart_applies_each_batch_once(spark, data_root, tmp_path):
    import time

    folder = str(data_root / "sf0.001")
    paths = {
        name: _split(spark, read_source(spark, folder, name), str(tmp_path / name), 3)
        for name in feeds.ORDER_FEEDS
    }
    run = str(tmp_path / "upsert")
    store = warehouse.warehouse_store(spark, f"{run}/tables", folder)
    reference = feeds.reference_data(spark, folder)
    first = stream_warehouse.start_upsert(
        spark, paths, reference, store, run, max_files_per_trigger=1, available_now=False
    )
    try:
        while first.isActive and len(first.recentProgress) < 1:
            time.sleep(0.2)
    finally:
        first.stop()
    stream_warehouse.start_upsert(spark, paths, reference, store, run, max_files_per_trigger=1).awaitTermination()
    star = {t: store.read(t) for t in warehouse.STAR_TABLES}
    got = warehouse.facts_with_natural_keys(star["f_order"], star, 0).select(*stream_warehouse.FACT_COLUMNS)
    expected = warehouse.prepared_load(spark, folder, "restart-ref").facts().select(*stream_warehouse.FACT_COLUMNS)
    assert _rows(got) == _rows(expected)
    journals = [p.name for p in (tmp_path / "upsert" / "tables" / "_loads").iterdir() if p.name.endswith(".json") and not p.name.startswith(".")]
    staged = [p.name for p in (tmp_path / "upsert" / "staged").iterdir() if p.name.startswith("batch=")]
    assert len(journals) == len(staged)
