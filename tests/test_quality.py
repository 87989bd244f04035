"""Each rule finds the row made to break it, and passes the rows made to pass.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from starmart import schemas
from starmart.operators import quality
from starmart.plans import analytics

D = dt.date
T0 = dt.datetime(2021, 6, 1)
T1 = dt.datetime(2023, 6, 1)


def _loose(schema):
    """The declared schema with every column nullable, so broken rows can be built."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def small_star(spark):
    sellers = [
        (1, "Ada", "Kiln 1", D(1980, 1, 1), "ada@x.test", T0),
        (2, "Bo", "Loom 2", D(1981, 1, 1), "bo@x.test", T1),
        (3, "Ada", "Kiln 9", D(1980, 1, 1), "ada@x.test", T0),  # same natural key as id 1
    ]
    buyers = [
        (1, "Cy", "Elm 3", D(2000, 2, 29), "cy@x.test", T1),
        (2, "Di", "Oak 4", D(1985, 2, 28), None, T1),  # null email
    ]
    products = [
        (1, "Mug", "Glazed", "ceramics", 105, T0),
        (2, "Mug", "Glazed", "ceramics", 120, T1),  # repriced: a second product row
        (3, "Free", "Sample", "paper", 0, T1),  # zero price
    ]
    facts = [
        (1, 1, 1, 1, D(2023, 1, 5), D(2023, 1, 5), "done", T1),  # same-day completion passes
        (2, 2, 1, 1, D(2023, 1, 6), D(2023, 1, 4), "done", T1),  # completes before creation
        (3, 1, 2, 2, D(2023, 1, 7), None, "Done", T1),  # status case differs
        (4, 1, 2, 9, D(2023, 1, 8), None, "done ", T1),  # unknown buyer, trailing space
        (5, 1, 2, 1, D(2023, 1, 9), D(2023, 1, 12), "delivery", T1),  # date while not done
        (5, 1, 2, 1, D(2023, 1, 9), None, "done", T1),  # repeated id, done without date
    ]
    return {
        "d_craftsman": spark.createDataFrame(sellers, _loose(schemas.D_CRAFTSMAN)),
        "d_customer": spark.createDataFrame(buyers, _loose(schemas.D_CUSTOMER)),
        "d_product": spark.createDataFrame(products, _loose(schemas.D_PRODUCT)),
        "f_order": spark.createDataFrame(facts, _loose(schemas.F_ORDER)),
    }


def test_not_null(spark):
    rows = {tuple(r) for r in quality.check_not_null(small_star(spark)).collect()}
    assert rows == {("d_customer", "customer_email", 1)}


def test_primary_keys(spark):
    rows = {tuple(r) for r in quality.check_primary_keys(small_star(spark)).collect()}
    assert rows == {("f_order", 5, 2)}


def test_price_status_dates(spark):
    s = small_star(spark)
    assert [tuple(r) for r in quality.check_price_positive(s["d_product"]).collect()] == [(3, 0)]
    assert sorted(tuple(r) for r in quality.check_status_domain(s["f_order"]).collect()) == [
        (3, "Done"), (4, "done ")
    ]
    assert [r.order_id for r in quality.check_date_order(s["f_order"]).collect()] == [2]


def test_foreign_keys_and_purge(spark):
    s = small_star(spark)
    assert [tuple(r) for r in quality.check_foreign_keys(s).collect()] == [(4, "customer", 9)]
    restrict = {tuple(r) for r in quality.check_delete_restrict(s, dt.datetime(2022, 1, 1)).collect()}
    assert restrict == {("d_craftsman", 1, 2), ("d_product", 1, 5)}
    unused = {(r.table_name, r.id) for r in quality.unreferenced_dimension_rows(s).collect()}
    assert unused == {("d_craftsman", 3), ("d_product", 3)}


def test_duplicate_natural_keys_and_price_versions(spark):
    s = small_star(spark)
    dups = {(r.table_name, tuple(r.row_ids), r.rows) for r in quality.duplicate_natural_keys(s).collect()}
    assert dups == {("d_craftsman", (1, 3), 2), ("f_order", (5, 5), 2)}
    versions = [tuple(r) for r in analytics.product_price_versions(s).collect()]
    assert versions == [("Mug", "Glazed", [105, 120], [1, 2], 6)]


def test_completion_status_mismatch(spark):
    rows = {(r.order_id, r.kind) for r in quality.completion_status_mismatch(small_star(spark)["f_order"]).collect()}
    assert rows == {(5, "date_without_done"), (5, "done_without_date")}


def _wide(spark, rows):
    return spark.createDataFrame(rows, schemas.WIDE)


def _row(order_id, **over):
    base = dict(
        order_id=order_id, order_created_date=D(2023, 10, 1), order_completion_date=None,
        order_status="created", craftsman_id=1, craftsman_name="Ada", craftsman_address="Kiln 1",
        craftsman_birthday=D(1980, 1, 1), craftsman_email="ada@x.test", product_id=1,
        product_name="Mug", product_description="Glazed", product_type="ceramics", product_price=105,
        customer_id=1, customer_name="Cy", customer_address="Elm 3", customer_birthday=D(2000, 2, 29),
        customer_email="cy@x.test",
    )
    base.update(over)
    return tuple(base[c] for c in schemas.WIDE_COLUMNS)


def test_batch_reasons(spark):
    rows = [
        _row(1),
        _row(2, order_created_date=D(2023, 10, 2), customer_email=None),
        _row(3, order_created_date=D(2023, 10, 3), order_status=None),
        _row(4, order_created_date=D(2023, 10, 4), order_status="cancelled", product_price=0),
        _row(5, order_created_date=D(2023, 10, 5), order_completion_date=D(2023, 10, 1)),
        # Same seller key as the others, with a second address: a conflict.
        _row(6, order_created_date=D(2023, 10, 6), craftsman_address="Kiln 2"),
    ]
    classified = quality.classify_batch(_wide(spark, rows))
    reasons = {r.order_id: sorted(r._reasons) for r in classified.collect()}
    assert reasons[2] == ["null:customer_email"]
    assert reasons[3] == ["null:order_status"]
    assert reasons[4] == ["price", "status"]
    assert reasons[5] == ["dates"]
    assert reasons[1] == ["conflict"] and reasons[6] == ["conflict"]
    totals = {r.reason: r.rows for r in quality.reason_totals(classified).collect()}
    assert totals == {"null:customer_email": 1, "null:order_status": 1, "price": 1, "status": 1, "dates": 1, "conflict": 2}
    assert quality.accepted_rows(classified).count() == 0


def test_batch_rows_stay_in_place_when_few_conflict(spark):
    rows = [
        _row(i, craftsman_email=f"s{i}@x.test", customer_email=f"b{i}@x.test", product_name=f"Mug {i}", customer_address=f"Elm {i}")
        for i in range(4_000)
    ]
    repeated = [rows[5], rows[5], rows[9]]
    conflict = _row(7, craftsman_email="s7@x.test", customer_email="b7@x.test", product_name="Mug 7", customer_address="Oak 1")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        classified = quality.classify_batch(_wide(spark, rows + repeated + [conflict]).repartition(2))
        found = classified.collect()
        plan = classified._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert len(found) == 4_001
    assert sorted(r.customer_address for r in found if r._reasons) == ["Elm 7", "Oak 1"]


def test_source_profile_counts_repeats_with_nulls_equal(spark):
    rows = [_row(1, customer_email=None), _row(1, customer_email=None), _row(2, product_price=-5)]
    report = {(r.check, r.rows) for r in quality.source_quality_report({"craft_market_wide": _wide(spark, rows)}).collect()}
    assert report == {("null:customer_email", 2), ("repeat", 1), ("price", 1)}


def test_unique_grain_and_merge_cardinality(spark):
    marts = spark.createDataFrame([(1, "2023-01"), (1, "2023-01"), (1, "2023-02")], "craftsman_id long, report_period string")
    assert [tuple(r) for r in quality.check_unique_grain(marts, ["craftsman_id", "report_period"]).collect()] == [(1, "2023-01", 2)]
    target = spark.createDataFrame([("Ada", "a@x.test"), ("Bo", "b@x.test")], "name string, email string")
    # Made-up batch: Ada sent with two addresses, Cy twice but not stored.
    source = spark.createDataFrame(
        [("Ada", "a@x.test", "Kiln 1"), ("Ada", "a@x.test", "Kiln 2"), ("Cy", "c@x.test", "Elm"), ("Cy", "c@x.test", "Oak")],
        "name string, email string, address string",
    )
    assert [tuple(r) for r in quality.check_merge_cardinality(target, source, ["name", "email"]).collect()] == [("Ada", "a@x.test", 2)]


def test_upsert_refuses_a_key_matching_two_source_rows(spark):
    import pytest

    from starmart.operators.merge import merge_upsert

    target = spark.createDataFrame([(1, "Ada", "a@x.test", "Kiln 1", T0)], "id long, name string, email string, address string, load_dttm timestamp_ntz")
    source = spark.createDataFrame([("Ada", "a@x.test", "Kiln 2"), ("Ada", "a@x.test", "Kiln 3")], "name string, email string, address string")
    with pytest.raises(ValueError):
        merge_upsert(target, source, ["name", "email"], ["address"], "id", T1, 1, ["id", "name", "email", "address", "load_dttm"])
