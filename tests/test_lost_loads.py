"""No load is lost when others stop, are rejected, or run between the micro-batches of a stream."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.defaults import AS_OF, LOAD_TS, NEXT_LOAD_TS
from starmart.operators.merge import touched_rows
from starmart.plans import tables, warehouse
from starmart.sources.store import read_next_sources, read_source, read_sources
from starmart.streaming import feeds
from starmart.streaming import warehouse as stream_warehouse


class Stopped(Exception):
    pass


def stop(step):
    if step == "d_product":
        raise Stopped(step)


def _touched(store, load_ts):
    return touched_rows(store.read("f_order"), load_ts).count()


def test_load_that_was_rejected_and_stopped_blocks_others(spark, data_root):
    folder = str(data_root / "sf0.001")
    store = warehouse.warehouse_store(spark, warehouse.new_run_dir(spark, "rejected"), folder)
    first, second = read_sources(spark, folder), read_next_sources(spark, folder)
    with pytest.raises(warehouse.LoadRejected):
        warehouse.load_warehouse(spark, store, first, LOAD_TS, strict=True)
    # A rejected load is over, and stops no other one.
    assert warehouse.stopped_loads(store) == []
    with pytest.raises(Stopped):
        warehouse.load_warehouse(spark, store, first, LOAD_TS, on_step=stop)
    with pytest.raises(warehouse.LoadRefused) as info:
        warehouse.load_warehouse(spark, store, second, NEXT_LOAD_TS)
    assert info.value.reason == "unfinished"
    # Its extracts have been replaced meanwhile; the nightly run finishes it from the batch it staged.
    tables.nightly_run(spark, store, second, NEXT_LOAD_TS, NEXT_LOAD_TS, AS_OF)
    assert warehouse.loads_done(store) == [LOAD_TS, NEXT_LOAD_TS]
    facts = warehouse.run_load_two_batches(spark, folder)
    assert _touched(store, LOAD_TS) == facts.where(F.col("load_dttm") == F.lit(LOAD_TS)).count() > 0
    assert _touched(store, NEXT_LOAD_TS) == facts.where("touched_by_2").count() > 0


def test_stopped_load_starts_over_on_a_changed_star(spark, data_root):
    folder = str(data_root / "sf0.001")
    store = warehouse.warehouse_store(spark, warehouse.new_run_dir(spark, "over"), folder)
    with pytest.raises(Stopped):
        warehouse.load_warehouse(spark, store, read_sources(spark, folder), LOAD_TS, on_step=stop)
    # Made up for this test: someone else adds a seller in between.
    new = store.read("d_craftsman").limit(1).withColumn("craftsman_id", F.lit(1).cast("long")).withColumn("craftsman_name", F.lit("Added"))
    store.write("d_craftsman", store.read("d_craftsman").unionByName(new))
    warehouse.load_warehouse(spark, store, read_sources(spark, folder), LOAD_TS)
    assert store.read("d_craftsman").where("craftsman_name = 'Added'").count() == 1


def test_stream_keeps_ids_stamps_and_other_loads(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    paths = {name: str(tmp_path / name) for name in feeds.ORDER_FEEDS}
    orders = {name: read_source(spark, folder, name) for name in feeds.ORDER_FEEDS}

    def send(part: int) -> None:
        for name, path in paths.items():
            orders[name].where(F.col("order_id") % 3 == part).coalesce(1).write.mode("append").parquet(path)
        stream_warehouse.start_upsert(spark, paths, feeds.reference_data(spark, folder), store, str(tmp_path / "run")).awaitTermination()

    def marks() -> dict[str, dict]:
        found = {}
        for table in warehouse.STAR_TABLES:
            attributes = schemas.UPDATED_ATTRIBUTES[table]
            found[table] = {r[schemas.STAR_ID[table]]: tuple(r[c] for c in [*schemas.NATURAL_KEYS[table], *attributes, "load_dttm"]) for r in store.read(table).collect()}
        return found

    store = warehouse.warehouse_store(spark, str(tmp_path / "tables"), folder)
    send(0)
    first = marks()
    send(1)
    second = marks()
    for table in warehouse.STAR_TABLES:
        keys = len(schemas.NATURAL_KEYS[table])
        for key, row in first[table].items():
            # A row may go if a later one conflicts with it; otherwise its id and, if unchanged, its stamp stay.
            if key in second[table]:
                assert second[table][key][:keys] == row[:keys]
                if row[-1] >= LOAD_TS and second[table][key][:-1] == row[:-1]:
                    assert second[table][key][-1] == row[-1]
        assert len(first[table].keys() - second[table].keys()) < len(first[table]) / 20
    nightly = LOAD_TS + dt.timedelta(days=7)
    warehouse.load_warehouse(spark, store, read_next_sources(spark, folder), nightly)
    before = touched_rows(store.read("f_order"), nightly).select("order_id").cache()
    assert before.count() > 0
    send(2)
    # The stream went on from the star that the nightly load left, and stamped some of its orders again.
    after = store.read("f_order").where(F.col("load_dttm") >= F.lit(nightly))
    assert before.join(after, "order_id", "left_anti").count() == 0
    newest = store.read("f_order").agg(F.max("load_dttm")).first()[0]
    assert newest > nightly and warehouse.stopped_loads(store) == []
