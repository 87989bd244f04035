"""The lifetime summary of buyers, on orders made up for the test."""

from __future__ import annotations

from starmart.plans import analytics


def test_tasks_hold_a_steady_number_of_orders(spark, monkeypatch):
    monkeypatch.setattr(analytics, "ORDERS_PER_TASK", 20, raising=False)
    orders = spark.range(600).selectExpr(
        "id order_id", "id % 40 customer_id", "id % 3 craftsman_id", "id % 5 product_id",
        "date_add(date'2023-01-15', cast(31 * (id % 2) as int)) order_created_date", "if(id % 4 = 0, 'done', 'created') order_status",
    )
    star = {
        "f_order": orders,
        "d_customer": spark.range(39).selectExpr("id customer_id"),
        "d_product": spark.range(5).selectExpr("id product_id", "10 * id product_price"),
    }
    summary = analytics.customer_lifetime_summary(star)
    assert summary.rdd.getNumPartitions() == 31
    found = {r.customer_id: r for r in summary.collect()}
    assert sorted(found) == list(range(39))
    for buyer, row in found.items():
        own = range(buyer, 600, 40)
        assert (row.count_order, row.distinct_craftsmen, row.active_months) == (15, 3, 1)
        assert row.total_spending == sum(10 * (i % 5) for i in own)
        assert row.done_share == (buyer % 4 == 0)
        assert row.first_period == row.last_period == ("2023-02" if buyer % 2 else "2023-01")
