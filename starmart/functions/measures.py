"""Aggregate measures shared by the seller, buyer and sales reports.

All measures of a report go into one ``agg`` call, so Spark plans a single
partial aggregation on the map side and one exchange.  ``mode`` and
``percentile`` keep a count per distinct value (categories, day counts,
sellers of one buyer), so their buffers stay small even for a hot group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.scalar import median_to, net_of_fee, platform_fee, round_ratio


def total_price(price: str = "product_price") -> Column:
    """Exact revenue: the sum of whole-unit prices as ``decimal(30,0)``."""
    return F.sum(F.col(price).cast("decimal(20,0)"))


def status_counts(status: str = "order_status") -> list[Column]:
    """One count per allowed status (exact match) and a count of everything not done."""
    s = F.col(status)
    return [
        F.count_if(s == "created").alias("count_order_created"),
        F.count_if(s == "in progress").alias("count_order_in_progress"),
        F.count_if(s == "delivery").alias("count_order_delivery"),
        F.count_if(s == "done").alias("count_order_done"),
        # ``status != 'done'`` is null for a null status; such an order is not done.
        F.count_if(~F.coalesce(s == "done", F.lit(False))).alias("count_order_not_done"),
    ]


STATUS_COUNT_COLUMNS = [
    "count_order_created",
    "count_order_in_progress",
    "count_order_delivery",
    "count_order_done",
    "count_order_not_done",
]


def partial_order_measures(extra: list[Column] | None = None) -> list[Column]:
    """Raw aggregates of a seller or buyer month, finished by :func:`finish_order_measures`."""
    return [
        total_price().alias("_total"),
        F.count("order_id").alias("count_order"),
        F.sum("product_price").alias("_price_sum"),
        F.count("product_price").alias("_price_n"),
        median_to(F.col("days"), 10, 1).alias("median_time_order_completed"),
        F.mode("product_type", deterministic=True).alias("top_product_category"),
        *status_counts(),
        *(extra or []),
    ]


def finish_avg_price() -> Column:
    return round_ratio(F.col("_price_sum"), F.col("_price_n"), 2, 10).alias("avg_price_order")


def finish_net(total: str = "_total") -> Column:
    return net_of_fee(F.col(total)).alias("craftsman_money")


def finish_fee(total: str = "_total") -> Column:
    return platform_fee(F.col(total)).alias("platform_money")
