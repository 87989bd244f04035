"""Repair of duplicate keys, waiting orders, histories and control totals against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.defaults import LOAD_TS, NEXT_LOAD_TS, REPAIR_TS
from starmart.plans import control, history, repair, waiting, warehouse
from starmart.sources import conform
from starmart.sources.store import read_next_sources, read_sources, read_star
from oracle import normalized


def _rows(df, cols=None):
    return normalized([tuple(r) for r in df.select(*(cols or df.columns)).collect()])


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


# -- duplicate keys -------------------------------------------------------------------------


def merged_in_python(star: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """The repaired tables, row by row."""
    moved = {}
    for table in [*warehouse.DIMENSIONS, "f_order"]:
        id_col, groups = schemas.STAR_ID[table], defaultdict(list)
        for row in star[table]:
            if table == "f_order":
                new = {c: moved.get((c, row[c]), row[c]) for c in ("product_id", "craftsman_id", "customer_id")}
                row = {**row, **new, "changed": any(row[c] != v for c, v in new.items())}
            groups[tuple(row[k] for k in schemas.NATURAL_KEYS[table])].append(row)
        star[table] = []
        for rows in groups.values():
            kept, latest = min(rows, key=lambda r: r[id_col]), max(rows, key=lambda r: (r["load_dttm"], r[id_col]))
            moved |= {(id_col, r[id_col]): kept[id_col] for r in rows}
            kept = {**kept, **{a: latest[a] for a in schemas.UPDATED_ATTRIBUTES[table]}}
            if len(rows) > 1 or kept.pop("changed", False):
                kept["load_dttm"] = REPAIR_TS
            star[table].append({c: kept[c] for c in schemas.STAR[table].fieldNames()})
    return star


def test_duplicate_keys_are_merged(spark, data_root):
    store = warehouse.warehouse_store(spark, warehouse.new_run_dir(spark, "merge-test"), str(data_root / "sf0.001"))
    star = read_star(spark, str(data_root / "sf0.001"))
    # Made up for this test: some rows stored twice, with other ids, attributes and times.
    changes = {"d_craftsman": ("craftsman_address", 3), "d_customer": ("customer_address", 4), "d_product": ("product_type", 5), "f_order": ("order_status", 6)}
    for table, (attribute, part) in changes.items():
        id_col, later = schemas.STAR_ID[table], F.when(F.hash(schemas.STAR_ID[table]) % 2 == 0, F.lit(LOAD_TS)).otherwise(F.lit(dt.datetime(2000, 1, 1)))
        again = star[table].where(F.col(id_col) % part == 0).withColumn(id_col, -F.col(id_col)).withColumn(attribute, F.lit("done")).withColumn("load_dttm", later)
        store.write(table, star[table].unionByName(again))
    stored = {t: [r.asDict() for r in store.read(t).collect()] for t in warehouse.STAR_TABLES}
    state = store.state()
    assert set(repair.merge_duplicate_keys(store, REPAIR_TS)) == set(changes)
    assert store.state() == state + 1
    for table, rows in merged_in_python(stored).items():
        assert _rows(store.read(table)) == normalized([tuple(r.values()) for r in rows]), table
    assert repair.merge_duplicate_keys(store, REPAIR_TS + dt.timedelta(days=1)) == {} and store.state() == state + 1


# -- waiting orders -----------------------------------------------------------------------------


def test_waiting_orders_are_found(spark, folder):
    report = waiting.run_recover_orphan_orders(spark, folder)
    first, following = read_sources(spark, folder), read_next_sources(spark, folder)
    assert _rows(report.drop("found_rows")) == _rows(conform.source_orphans(first))
    for table, lookups in waiting.LOOKUPS.items():
        for reason, lookup, keys in lookups:
            old, new = ({tuple(r) for r in s[lookup].select(*keys).collect()} for s in (first, following))
            orders = first[table].select("order_id", *keys).collect()
            want = Counter(r.order_id for r in orders if tuple(r)[1:] not in old and tuple(r)[1:] in new)
            got = report.where((F.col("source_table") == table) & (F.col("reason") == reason)).collect()
            assert {r.order_id: r.found_rows for r in got if r.found_rows} == dict(want)


def test_recovered_orders_load_once(spark, data_root):
    folder = str(data_root / "sf0.001")
    first, following = read_sources(spark, folder), read_next_sources(spark, folder)
    # Made up for this test: the first batch lacks some sellers and buyers, which the next one brings, some changed.
    late_sellers = first["craft_market_craftsmans"].where("craftsman_id % 3 = 0")
    late_buyers = first["craft_market_customers"].where("customer_id % 2 = 0")
    short = {
        **first,
        "craft_market_craftsmans": first["craft_market_craftsmans"].where("craftsman_id % 3 != 0"),
        "craft_market_customers": first["craft_market_customers"].where("customer_id % 2 != 0"),
    }
    following["craft_market_craftsmans"] = late_sellers
    following["craft_market_customers"] = late_buyers.where("customer_id % 4 = 0")
    following["craft_market_orders"] = first["craft_market_orders"].where("order_id % 5 = 0").withColumn("order_status", F.lit("done"))
    store = warehouse.warehouse_store(spark, warehouse.new_run_dir(spark, "recover"), folder)
    warehouse.load_warehouse(spark, store, short, LOAD_TS)
    waiting.keep_waiting(store, short)
    held = waiting.read_waiting(store, "craft_market_orders").count()
    got = waiting.recovered_orders(store, following)
    ready = first["craft_market_orders"].where("order_id % 5 != 0 and (craftsman_id % 3 = 0 or customer_id % 2 = 0) and (customer_id % 4 = 0 or customer_id % 2 != 0)")
    want = conform.conform_normalized_source(ready, first["craft_market_craftsmans"], first["craft_market_customers"])
    assert 0 < want.count() and _rows(got.distinct()) == _rows(want.distinct())
    waiting.load_with_waiting(spark, store, following, NEXT_LOAD_TS)
    left = waiting.read_waiting(store, "craft_market_orders")
    assert 0 < left.count() < held
    sent = {r[0] for r in got.select("order_id").collect()} & {r[0] for r in left.select("order_id").collect()}
    # All late sellers came, so only orders of the new batch itself can lack one.
    assert not sent and left.where("order_id % 5 != 0 and array_contains(missing, 'no_seller')").count() == 0


# -- histories ------------------------------------------------------------------------------------


def test_histories_keep_every_version(spark, folder):
    first = warehouse.prepared_load(spark, folder, "versions")
    history.record_versions(first, warehouse.STAR_TABLES)
    second = warehouse.load_warehouse(spark, first.store, read_next_sources(spark, folder), NEXT_LOAD_TS)
    for _ in range(2):  # recording a load again changes nothing
        history.record_versions(second, warehouse.STAR_TABLES)
    stars = [(None, first.base_star()), (LOAD_TS, second.base_star()), (NEXT_LOAD_TS, second.star())]
    for table in warehouse.STAR_TABLES:
        id_col, attributes, want = schemas.STAR_ID[table], schemas.UPDATED_ATTRIBUTES[table], defaultdict(list)
        for load_ts, star in stars:
            for r in star[table].collect():
                values = tuple(r[a] for a in attributes)
                if not want[r[id_col]] or want[r[id_col]][-1][0] != values:
                    want[r[id_col]].append((values, load_ts or r.load_dttm))
        rows = []
        for key, found in want.items():
            ends = [start for _, start in found[1:]] + [None]
            rows += [(key, *values, start, n, end) for n, ((values, start), end) in enumerate(zip(found, ends), 1)]
        assert _rows(history.versions(first.store, table), [id_col, *attributes, "valid_from", "version", "valid_to"]) == normalized(rows)


def test_regressed_statuses_are_marked(spark, folder):
    rows, seen = history.run_order_status_history(spark, folder).orderBy("order_id", "version").collect(), defaultdict(list)
    for r in rows:
        rank = schemas.STATUSES.index(r.order_status)
        assert r.regressed == (rank < max(seen[r.order_id], default=0)) and r.version == len(seen[r.order_id]) + 1
        seen[r.order_id].append(rank)


# -- control totals ------------------------------------------------------------------------------


def test_every_source_row_is_accounted_for(spark, folder, monkeypatch):
    totals, sources = control.run_batch_control_totals(spark, folder).collect(), read_sources(spark, folder)
    for table in waiting.ORDER_TABLES:
        assert sum(r.rows for r in totals if r.source_table == table) == sources[table].count()
    orphans = {(r.source_table, r.order_id): r.rows for r in conform.source_orphans(sources).collect()}
    assert sum(r.orders for r in totals if r.outcome == "orphan") == len(orphans)
    natural = warehouse.facts_with_natural_keys
    # Made-up loss: a part of the facts is hidden.
    monkeypatch.setattr(warehouse, "facts_with_natural_keys", lambda *a: natural(*a).where("order_created_date < '2023-12-15'"))
    with pytest.raises(control.RowsLost):
        control.run_batch_control_totals(spark, folder)
