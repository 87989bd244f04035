"""Seller, buyer and sales reports over the star schema.

Each report starts from the order fact, joins only the dimensions whose
attributes are needed per order, aggregates, and joins the descriptive
dimension columns *after* aggregation: the aggregate has one row per entity
and month, far fewer than the orders, so the largest join is avoided.  The
inner join after aggregation drops the same orders as an inner join before it
would, since dimension ids are unique.

Joins carry no broadcast hints.  With adaptive execution Spark broadcasts a
dimension only when its measured size is under the broadcast threshold and
falls back to a sort-merge join otherwise, splitting the partition of a hot
seller when it is skewed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.defaults import AS_OF
from starmart.functions.measures import (
    STATUS_COUNT_COLUMNS,
    finish_avg_price,
    finish_fee,
    finish_net,
    partial_order_measures,
    status_counts,
    total_price,
)
from starmart.functions.scalar import age_years, days_between, month_label, round_ratio

Star = dict[str, DataFrame]

FACT_COLUMNS = [
    "order_id",
    "product_id",
    "craftsman_id",
    "customer_id",
    "order_created_date",
    "order_completion_date",
    "order_status",
]


def _facts_with_products(star: Star) -> DataFrame:
    facts = star["f_order"].select(*FACT_COLUMNS)
    products = star["d_product"].select("product_id", "product_price", "product_type")
    return facts.join(products, "product_id")


def _order_columns() -> list:
    return [
        "order_id",
        "craftsman_id",
        "customer_id",
        month_label("order_created_date").alias("report_period"),
        "product_price",
        "product_type",
        "order_status",
        days_between("order_completion_date", "order_created_date").alias("days"),
    ]


Restrict = Callable[[DataFrame], DataFrame]


def _restrict(detail: DataFrame, restrict: Restrict | None) -> DataFrame:
    """Apply an optional restriction (for example a semi-join to changed keys) to detail rows."""
    return detail if restrict is None else restrict(detail)


def craftsman_detail(star: Star, as_of: dt.date = AS_OF) -> DataFrame:
    """Orders with product price and type and the buyer's age; sellers not yet joined."""
    buyers = star["d_customer"].select(
        "customer_id", age_years("customer_birthday", as_of).alias("customer_age")
    )
    return (
        _facts_with_products(star)
        .join(buyers, "customer_id")
        .select(*_order_columns(), "customer_age")
    )


def craftsman_report(star: Star, as_of: dt.date = AS_OF, restrict: Restrict | None = None) -> DataFrame:
    """Seller by month report.

    ``restrict`` optionally limits the order rows before aggregation (for
    example to some sellers or seller months); incremental refreshes use it to
    recompute only what changed.
    """
    detail = _restrict(craftsman_detail(star, as_of), restrict)
    agg = detail.groupBy("craftsman_id", "report_period").agg(
        *partial_order_measures(
            [F.sum("customer_age").alias("_age_sum"), F.count("customer_age").alias("_age_n")]
        )
    )
    sellers = star["d_craftsman"].select(*[f.name for f in schemas.CRAFTSMAN_FIELDS])
    return agg.join(sellers, "craftsman_id").select(
        *[f.name for f in schemas.CRAFTSMAN_FIELDS],
        finish_net(),
        finish_fee(),
        "count_order",
        finish_avg_price(),
        round_ratio(F.col("_age_sum"), F.col("_age_n"), 1, 3).alias("avg_age_customer"),
        "median_time_order_completed",
        "top_product_category",
        *STATUS_COUNT_COLUMNS,
        "report_period",
    )


def customer_report(star: Star, as_of: dt.date = AS_OF, restrict: Restrict | None = None) -> DataFrame:
    """Buyer by month report; ``restrict`` limits the order rows before aggregation.

    No buyer measure depends on the reporting date; ``as_of`` is accepted so
    both marts share one refresh routine.

    A buyer has few orders in a month, so partial sums would be larger than the orders themselves.
    The orders are gathered by buyer instead, where they also meet the buyer's own columns.
    """
    detail = _restrict(_facts_with_products(star).select(*_order_columns()), restrict)
    agg = detail.repartition("customer_id").groupBy("customer_id", "report_period").agg(
        *partial_order_measures(
            [F.mode("craftsman_id", deterministic=True).alias("top_craftsman_id")]
        )
    )
    buyers = star["d_customer"].select(*[f.name for f in schemas.CUSTOMER_FIELDS])
    return agg.join(buyers, "customer_id").select(
        *[f.name for f in schemas.CUSTOMER_FIELDS],
        F.col("_total").try_cast("decimal(15,2)").alias("customer_spending"),
        finish_fee(),
        "count_order",
        finish_avg_price(),
        "median_time_order_completed",
        "top_product_category",
        "top_craftsman_id",
        *STATUS_COUNT_COLUMNS,
        "report_period",
    )


def order_detail(star: Star, as_of: dt.date = AS_OF) -> DataFrame:
    """One enriched row per order that has all three dimension rows."""
    facts = star["f_order"].select(*FACT_COLUMNS, F.col("load_dttm").alias("_fl"))
    products = star["d_product"].select(
        "product_id", "product_price", "product_type", F.col("load_dttm").alias("_pl")
    )
    buyers = star["d_customer"].select(
        "customer_id",
        age_years("customer_birthday", as_of).alias("customer_age"),
        F.col("load_dttm").alias("_cl"),
    )
    sellers = star["d_craftsman"].select(
        "craftsman_id",
        age_years("craftsman_birthday", as_of).alias("craftsman_age"),
        F.col("load_dttm").alias("_sl"),
    )
    return (
        facts.join(products, "product_id")
        .join(buyers, "customer_id")
        .join(sellers, "craftsman_id")
        .select(
            "order_id",
            "craftsman_id",
            "customer_id",
            "product_id",
            "product_price",
            "product_type",
            "order_status",
            month_label("order_created_date").alias("report_period"),
            days_between("order_completion_date", "order_created_date").alias("days_to_complete"),
            "craftsman_age",
            "customer_age",
            F.greatest("_fl", "_pl", "_cl", "_sl").alias("max_load_dttm"),
        )
    )


def orders_report(star: Star, as_of: dt.date = AS_OF, sort: bool = True) -> DataFrame:
    """Monthly sales report over every order with all three dimension rows.

    "Completed" means having a completion date, whatever the status.  Sorting
    by revenue is a presentation step over at most one row per month.
    """
    detail = order_detail(star, as_of)
    out = detail.groupBy("report_period").agg(
        total_price().alias("total_money"),
        F.count("order_id").alias("total_products"),
        F.avg("craftsman_age").alias("avg_age_craftsman"),
        F.avg("customer_age").alias("avg_age_customer"),
        *status_counts(),
        F.avg("days_to_complete").alias("avg_days_complete_orders"),
        F.percentile("days_to_complete", F.lit(0.5)).alias("median_days_complete_orders"),
    )
    out = out.select(*schemas.ORDERS_REPORT.fieldNames())
    if sort:
        out = out.orderBy("total_money", "report_period")
    return out


# -- jobs over a folder of warehouse tables ------------------------------------


def _star(spark, folder: str) -> Star:
    from starmart.sources.store import read_star

    return read_star(spark, folder)


def run_craftsman_report(spark, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Seller by month report over the star tables stored in ``folder``."""
    return craftsman_report(_star(spark, folder), as_of)


def run_customer_report(spark, folder: str) -> DataFrame:
    """Buyer by month report over the star tables stored in ``folder``."""
    return customer_report(_star(spark, folder))


def run_orders_report(spark, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly sales report over the star tables stored in ``folder``."""
    return orders_report(_star(spark, folder), as_of)


def run_order_detail(spark, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Enriched order rows over the star tables stored in ``folder``."""
    return order_detail(_star(spark, folder), as_of)
