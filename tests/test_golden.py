"""Hand-computed report values on a six-order marketplace.

The sellers, buyers, products and orders below are made up for the test.
They cover a tie between categories, half-unit fee rounding, a 29 February
birthday, a month with no completed order and a month restated by a late
status change.  Ages are taken on 2023-02-28.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starmart import schemas
from starmart.plans import incremental, reports
from starmart.sources.store import TableStore

D = dt.date
AS_OF = D(2023, 2, 28)
T1 = dt.datetime(2023, 3, 1, 1)
T2 = dt.datetime(2023, 3, 1, 2)

SELLERS = [
    (1, "Ada", "Kiln Road 1", D(1980, 5, 10), "ada@example.test", T1),
    (2, "Bo", "Loom Street 2", D(1990, 12, 31), "bo@example.test", T1),
]
BUYERS = [
    (1, "Cy", "Elm 3", D(2000, 2, 29), "cy@example.test", T1),
    (2, "Di", "Oak 4", D(1985, 2, 28), "di@example.test", T1),
]
PRODUCTS = [
    (1, "Mug", "Glazed mug", "ceramics", 105, T1),
    (2, "Scarf", "Wool scarf", "textile", 200, T1),
    (3, "Spoon", "Birch spoon", "wood", 50, T1),
]
# order_id, product, seller, buyer, created, completed, status, load time
BATCH1 = [
    (1, 1, 1, 1, D(2022, 1, 5), D(2022, 1, 8), "done", T1),
    (2, 2, 1, 2, D(2022, 1, 10), D(2022, 1, 14), "done", T1),
    (3, 3, 2, 1, D(2022, 1, 31), None, "delivery", T1),
    (4, 1, 1, 2, D(2022, 2, 1), None, "created", T1),
    (5, 3, 2, 2, D(2022, 2, 15), None, "in progress", T1),
]
BATCH2 = [
    (3, 3, 2, 1, D(2022, 1, 31), D(2022, 2, 2), "done", T2),
    (6, 3, 2, 1, D(2022, 3, 1), None, "created", T2),
]


def star(spark, facts):
    return {
        "d_craftsman": spark.createDataFrame(SELLERS, schemas.D_CRAFTSMAN),
        "d_customer": spark.createDataFrame(BUYERS, schemas.D_CUSTOMER),
        "d_product": spark.createDataFrame(PRODUCTS, schemas.D_PRODUCT),
        "f_order": spark.createDataFrame(facts, schemas.F_ORDER),
    }


def after_batch2():
    by_id = {r[0]: r for r in BATCH1}
    by_id.update({r[0]: r for r in BATCH2})
    return list(by_id.values())


def _dec(x):
    return None if x is None else Decimal(x)


def craftsman_rows(df):
    return {
        (r.craftsman_id, r.report_period): (
            r.craftsman_money, r.platform_money, r.count_order, r.avg_price_order, r.avg_age_customer,
            r.median_time_order_completed, r.top_product_category,
            (r.count_order_created, r.count_order_in_progress, r.count_order_delivery,
             r.count_order_done, r.count_order_not_done),
        )
        for r in df.collect()
    }


CRAFTSMAN_1 = {
    (1, "2022-01"): (_dec("274.50"), 31, 2, _dec("152.50"), _dec("30.0"), _dec("3.5"), "ceramics", (0, 0, 0, 2, 0)),
    (1, "2022-02"): (_dec("94.50"), 11, 1, _dec("105.00"), _dec("38.0"), None, "ceramics", (1, 0, 0, 0, 1)),
    (2, "2022-01"): (_dec("45.00"), 5, 1, _dec("50.00"), _dec("22.0"), None, "wood", (0, 0, 1, 0, 1)),
    (2, "2022-02"): (_dec("45.00"), 5, 1, _dec("50.00"), _dec("38.0"), None, "wood", (0, 1, 0, 0, 1)),
}
CRAFTSMAN_2 = {
    **CRAFTSMAN_1,
    (2, "2022-01"): (_dec("45.00"), 5, 1, _dec("50.00"), _dec("22.0"), _dec("2.0"), "wood", (0, 0, 0, 1, 0)),
    (2, "2022-03"): (_dec("45.00"), 5, 1, _dec("50.00"), _dec("22.0"), None, "wood", (1, 0, 0, 0, 1)),
}


def customer_rows(df):
    return {
        (r.customer_id, r.report_period): (
            r.customer_spending, r.platform_money, r.count_order, r.avg_price_order,
            r.median_time_order_completed, r.top_product_category, r.top_craftsman_id,
            (r.count_order_created, r.count_order_in_progress, r.count_order_delivery,
             r.count_order_done, r.count_order_not_done),
        )
        for r in df.collect()
    }


CUSTOMER_1 = {
    (1, "2022-01"): (_dec("155.00"), 16, 2, _dec("77.50"), _dec("3.0"), "ceramics", 1, (0, 0, 1, 1, 1)),
    (2, "2022-01"): (_dec("200.00"), 20, 1, _dec("200.00"), _dec("4.0"), "textile", 1, (0, 0, 0, 1, 0)),
    (2, "2022-02"): (_dec("155.00"), 16, 2, _dec("77.50"), None, "ceramics", 1, (1, 1, 0, 0, 2)),
}
CUSTOMER_2 = {
    **CUSTOMER_1,
    (1, "2022-01"): (_dec("155.00"), 16, 2, _dec("77.50"), _dec("2.5"), "ceramics", 1, (0, 0, 0, 2, 0)),
    (1, "2022-03"): (_dec("50.00"), 5, 1, _dec("50.00"), None, "wood", 2, (1, 0, 0, 0, 1)),
}


def sales_rows(df):
    return [
        (r.report_period, int(r.total_money), r.total_products, round(r.avg_age_craftsman, 9),
         round(r.avg_age_customer, 9), r.avg_days_complete_orders, r.median_days_complete_orders,
         (r.count_order_created, r.count_order_in_progress, r.count_order_delivery,
          r.count_order_done, r.count_order_not_done))
        for r in df.collect()
    ]


def test_craftsman_report(spark):
    assert craftsman_rows(reports.craftsman_report(star(spark, BATCH1), AS_OF)) == CRAFTSMAN_1
    assert craftsman_rows(reports.craftsman_report(star(spark, after_batch2()), AS_OF)) == CRAFTSMAN_2


def test_customer_report(spark):
    assert customer_rows(reports.customer_report(star(spark, BATCH1), AS_OF)) == CUSTOMER_1
    assert customer_rows(reports.customer_report(star(spark, after_batch2()), AS_OF)) == CUSTOMER_2


def test_sales_report_sorted_by_revenue(spark):
    rows = sales_rows(reports.orders_report(star(spark, BATCH1), AS_OF))
    assert rows == [
        ("2022-02", 155, 2, 37.0, 38.0, None, None, (1, 1, 0, 0, 2)),
        ("2022-01", 355, 3, round(116 / 3, 9), round(82 / 3, 9), 3.5, 3.5, (0, 0, 1, 2, 1)),
    ]
    rows = sales_rows(reports.orders_report(star(spark, after_batch2()), AS_OF))
    assert rows == [
        ("2022-03", 50, 1, 32.0, 22.0, None, None, (1, 0, 0, 0, 1)),
        ("2022-02", 155, 2, 37.0, 38.0, None, None, (1, 1, 0, 0, 2)),
        ("2022-01", 355, 3, round(116 / 3, 9), round(82 / 3, 9), 3.0, 3.0, (0, 0, 0, 3, 0)),
    ]


@pytest.mark.parametrize("spec", [incremental.CRAFTSMAN_MART, incremental.CUSTOMER_MART], ids=lambda s: s.mart)
def test_incremental_marts_restate_january(spark, tmp_path, spec):
    store = TableStore(spark, str(tmp_path / "marts"))
    incremental.refresh_mart(store, star(spark, BATCH1), spec, T1 + dt.timedelta(minutes=30), AS_OF)
    result = incremental.refresh_mart(store, star(spark, after_batch2()), spec, T2 + dt.timedelta(minutes=30), AS_OF)
    assert result.changed_orders == 2
    assert result.watermark_out == T2
    read = craftsman_rows if spec is incremental.CRAFTSMAN_MART else customer_rows
    expected = CRAFTSMAN_2 if spec is incremental.CRAFTSMAN_MART else CUSTOMER_2
    assert read(store.read(spec.mart)) == expected


def test_refresh_does_not_depend_on_session_time_zone(spark, tmp_path):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        spec = incremental.CRAFTSMAN_MART
        store = TableStore(spark, str(tmp_path / "zoned"))
        incremental.refresh_mart(store, star(spark, BATCH1), spec, T1 + dt.timedelta(minutes=30), AS_OF)
        result = incremental.refresh_mart(store, star(spark, after_batch2()), spec, T2 + dt.timedelta(minutes=30), AS_OF)
        assert result.watermark_in == T1 and result.watermark_out == T2
        assert craftsman_rows(store.read(spec.mart)) == CRAFTSMAN_2
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
