"""Laws of the warehouse load: ids kept and unique, touched rows stamped, reloads
insert nothing, and an interrupted load ends as one clean load."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.defaults import LOAD_TS
from starmart.plans import warehouse
from starmart.sources.store import read_next_sources, read_sources, read_star
from oracle import normalized


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def loaded(spark, data_root):
    folder = str(data_root / "odd")
    return folder, warehouse.prepared_load(spark, folder, "law")


def test_existing_ids_and_rows_kept(spark, loaded):
    folder, outcome = loaded
    before = read_star(spark, folder)
    after = outcome.star()
    for table, id_col in schemas.STAR_ID.items():
        old_ids = before[table].select(id_col)
        assert old_ids.join(after[table].select(id_col), id_col, "left_anti").count() == 0
        assert after[table].select(id_col).distinct().count() == after[table].count()
        assert after[table].where(F.col(id_col).isNull()).count() == 0
        untouched = after[table].where(F.col("load_dttm") != F.lit(LOAD_TS))
        assert _rows(untouched) == _rows(before[table].join(untouched.select(id_col), id_col, "left_semi"))


def test_loaded_star_passes_every_check(spark, loaded):
    _folder, outcome = loaded
    from starmart.operators.quality import star_violations

    for name, violations in star_violations(outcome.star()).items():
        assert violations.count() == 0, name


def test_new_ids_follow_the_old_maximum(spark, loaded):
    _folder, outcome = loaded
    for table, id_col in schemas.STAR_ID.items():
        new = outcome.store.read(table).where(F.col(id_col) > outcome.journal["max_ids"][table])
        assert new.where(F.col("load_dttm") != F.lit(LOAD_TS)).count() == 0


def test_reload_inserts_nothing(spark, data_root):
    folder = str(data_root / "sf0.001")
    first = warehouse.prepared_load(spark, folder, "reload-test")
    after_first = {t: first.store.read(t) for t in warehouse.STAR_TABLES}
    counts = {t: df.count() for t, df in after_first.items()}
    touched = {t: df.where(F.col("load_dttm") == F.lit(LOAD_TS)).count() for t, df in after_first.items()}
    later = LOAD_TS + dt.timedelta(days=1)
    second = warehouse.load_warehouse(spark, first.store, read_sources(spark, folder), later)
    for table in warehouse.STAR_TABLES:
        df = second.store.read(table)
        assert df.count() == counts[table]
        assert df.where(F.col("load_dttm") == F.lit(later)).count() == touched[table]
        cols = [c for c in df.columns if c != "load_dttm"]
        v1 = first.store.read(table, version=first.journal["steps"][table])
        assert _rows(df.select(*cols)) == _rows(v1.select(*cols))


def test_half_written_version_is_ignored(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    store = warehouse.warehouse_store(spark, str(tmp_path / "wh"), folder)
    # A version folder without the commit marker, as a crash midway through a write leaves it.
    broken = tmp_path / "wh" / "d_craftsman" / "v000001"
    broken.mkdir(parents=True)
    (broken / "part-00000.parquet").write_bytes(b"not parquet")
    assert store.current_version("d_craftsman") == 0
    outcome = warehouse.load_warehouse(spark, store, read_sources(spark, folder))
    assert outcome.journal["steps"]["d_craftsman"] == 2
    assert store.read("d_craftsman").count() >= read_star(spark, folder)["d_craftsman"].count()


def test_strict_load_writes_nothing_on_dirty_batch(spark, data_root):
    folder = str(data_root / "sf0.01")
    store = warehouse.warehouse_store(spark, warehouse.new_run_dir(spark, "strict-test"), folder)
    with pytest.raises(warehouse.LoadRejected) as info:
        warehouse.load_warehouse(spark, store, read_sources(spark, folder), strict=True)
    reasons = {r["reason"]: r["rows"] for r in info.value.reasons.collect()}
    assert reasons and all(n > 0 for n in reasons.values())
    for table in warehouse.STAR_TABLES:
        assert store.current_version(table) == 0


def test_initial_load_gives_one_row_per_key(spark, data_root):
    folder = str(data_root / "odd")
    facts = warehouse.run_initial_load(spark, folder)
    assert facts.where(~F.col("is_new")).count() == 0
    keys = ["craftsman_name", "craftsman_email", "customer_name", "customer_email",
            "product_name", "product_description", "product_price", "order_created_date"]
    assert facts.groupBy(*keys).count().where("count > 1").count() == 0


def test_changed_only_stamping(spark, data_root):
    folder = str(data_root / "odd")
    sources = read_sources(spark, folder)
    touched = warehouse.prepared_load(spark, folder, "stamp-touched")
    store = warehouse.warehouse_store(spark, warehouse.new_run_dir(spark, "stamp-changed"), folder)
    changed = warehouse.load_warehouse(spark, store, sources, LOAD_TS, stamp="changed")
    cols = [c for c in warehouse.FACT_OUTPUT if c != "load_dttm"]
    assert _rows(changed.facts().select(*cols)) == _rows(touched.facts().select(*cols))
    before = read_star(spark, folder)
    for table, id_col in schemas.STAR_ID.items():
        after = store.read(table)
        attrs = schemas.UPDATED_ATTRIBUTES[table]
        old = before[table].select(
            id_col, F.lit(True).alias("_existed"), *[F.col(a).alias(f"_old_{a}") for a in attrs]
        )
        joined = after.join(old, id_col, "left")
        same = F.col("_existed").isNotNull()
        for a in attrs:
            same = same & F.col(a).eqNullSafe(F.col(f"_old_{a}"))
        # Rows that existed and kept their attributes keep their stamp too.
        assert joined.where(same & (F.col("load_dttm") == F.lit(LOAD_TS))).count() == 0
        assert joined.where(~same & (F.col("load_dttm") != F.lit(LOAD_TS))).count() == 0
    later = LOAD_TS + dt.timedelta(days=1)
    warehouse.load_warehouse(spark, store, sources, later, stamp="changed")
    for table in warehouse.STAR_TABLES:
        assert store.read(table).where(F.col("load_dttm") == F.lit(later)).count() == 0


def test_lossy_loads_are_refused(spark, data_root):
    folder = str(data_root / "sf0.001")
    store = warehouse.warehouse_store(spark, warehouse.new_run_dir(spark, "refused"), folder)
    first, second = read_sources(spark, folder), read_next_sources(spark, folder)
    later = LOAD_TS + dt.timedelta(days=7)

    def stop(step):
        if step == "d_product":
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        warehouse.load_warehouse(spark, store, first, LOAD_TS, on_step=stop)
    with pytest.raises(warehouse.LoadRefused) as info:
        warehouse.load_warehouse(spark, store, second, later)
    assert info.value.reason == "unfinished"
    warehouse.load_warehouse(spark, store, first, LOAD_TS)
    with pytest.raises(warehouse.LoadRefused) as info:
        warehouse.load_warehouse(spark, store, second, LOAD_TS)
    assert info.value.reason == "stamp_used"
    outcome = warehouse.load_warehouse(spark, store, second, later)
    assert outcome.facts().where(F.col("load_dttm") == F.lit(later)).count() > 0
    store.write(warehouse.MART_LOGS[0], spark.createDataFrame([(1, later)], schemas.LOAD_LOG))
    with pytest.raises(warehouse.LoadRefused) as info:
        warehouse.load_warehouse(spark, store, first, later - dt.timedelta(hours=1))
    assert info.value.reason == "stale_stamp"


def test_two_batches_keep_ids(spark, data_root):
    folder = str(data_root / "sf0.001")
    facts = warehouse.run_load_two_batches(spark, folder).cache()
    stored = read_star(spark, folder)["f_order"]
    assert facts.count() == facts.select("order_id").distinct().count()
    assert facts.where("inserted_by = 0").select("order_id").exceptAll(stored.select("order_id")).count() == 0
    assert facts.where("inserted_by = 2 AND (touched_by_1 OR NOT touched_by_2)").count() == 0
    assert facts.where("inserted_by = 1 AND NOT touched_by_1").count() == 0
    assert {r.inserted_by for r in facts.select("inserted_by").distinct().collect()} == {0, 1, 2}


@pytest.mark.parametrize("column, value", [("customer_email", "cast(null as string)"), ("customer_id", "1L")])
def test_broken_tables_are_refused(spark, data_root, tmp_path, column, value):
    for table, rows in read_star(spark, str(data_root / "sf0.001")).items():
        if table == "d_customer":
            rows = rows.withColumn(column, F.expr(value))  # broken for this test
        rows.write.parquet(str(tmp_path / f"{table}.parquet"))
    store = warehouse.warehouse_store(spark, warehouse.new_run_dir(spark, "broken"), str(tmp_path))
    with pytest.raises(warehouse.LoadRefused) as info:
        warehouse.load_warehouse(spark, store, read_sources(spark, str(data_root / "sf0.001")), LOAD_TS)
    assert info.value.reason == "broken_star"
    assert all(store.current_version(table) == 0 for table in warehouse.STAR_TABLES)


def test_batch_rows_meet_dimensions_without_shuffling_names(spark, sf001):
    star = read_star(spark, sf001)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        dims = {t: star[t] for t in warehouse.DIMENSIONS}
        keyed = warehouse.resolve_surrogate_keys(read_sources(spark, sf001)["craft_market_wide"], dims, LOAD_TS)
        plan = keyed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 6
    assert not [line for line in exchanges if "_name" in line or "_email" in line]


def test_mark_of_sent_rows_is_that_of_the_distinct_batch(spark):
    # Made-up rows: a repeat, and two orders that differ only in which of their dates is missing.
    day, rest = dt.date(2024, 1, 1), [1] + ["x"] * 2 + [None, "x"] + [2] + ["x"] * 3 + [9, 3] + ["x"] * 2 + [None, "x"]
    rows = spark.createDataFrame([(7, day, None, "done", *rest), (7, None, day, "done", *rest), (7, day, None, "done", *rest)], schemas.WIDE)
    mark = warehouse._mark_of_sent(None, rows)
    assert mark[0] == 2
    assert mark == warehouse._batch_mark(rows.distinct())
