"""Analytical jobs over the star: buyer lifetime, seller trends and loyalty,
load lag, commission reconciliation, price versions and approximate monthly
summaries.

Distinct counts are computed in two grouped stages (first the distinct
pairs, then a count per entity) instead of ``count(DISTINCT ...)`` over raw
orders; both stages combine map-side, so a hot seller or buyer never lands
in one task with all of its orders.  Month-over-month comparisons join the
monthly aggregate to itself on the previous calendar month rather than
using a window, so gaps in activity compare against nothing.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import total_price
from starmart.functions.scalar import days_between, month_label, net_of_fee, platform_fee
from starmart.sources.store import read_star

Star = dict[str, DataFrame]

# Orders loaded more than this many days after creation restate closed months.
LATE_AFTER_DAYS = 30


def _month_start(d) -> F.Column:
    return F.trunc(d, "month")


#: Orders that one task of the buyers' summary holds.
ORDERS_PER_TASK = 250_000


def customer_lifetime_summary(star: Star) -> DataFrame:
    # Buyers are dealt into partitions of a steady size, so that a task needs the same memory however many orders there are.
    partitions = 1 + star["f_order"].count() // ORDERS_PER_TASK
    facts = (
        star["f_order"]
        .join(star["d_product"].select("product_id", "product_price"), "product_id")
        .select(
            "customer_id",
            "craftsman_id",
            month_label("order_created_date").alias("period"),
            "order_id",
            "product_price",
            "order_status",
        )
        .repartition(partitions, "customer_id")
        .join(star["d_customer"].select("customer_id"), "customer_id")
    )
    by_month = facts.groupBy("customer_id", "period").agg(
        F.count("order_id").alias("n"),
        total_price().alias("spend"),
        F.count_if(F.col("order_status") == "done").alias("done"),
    )
    months = by_month.groupBy("customer_id").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("active_months"),
        F.sum("n").alias("count_order"),
        F.sum("spend").cast("decimal(30,0)").alias("total_spending"),
        F.sum("done").alias("_done"),
    )
    sellers = (
        facts.select("customer_id", "craftsman_id")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("distinct_craftsmen"))
    )
    return months.join(sellers, "customer_id").select(
        "customer_id",
        "first_period",
        "last_period",
        "active_months",
        "count_order",
        "total_spending",
        "distinct_craftsmen",
        (F.col("_done") / F.col("count_order")).alias("done_share"),
    )


def craftsman_revenue_trend(star: Star) -> DataFrame:
    monthly = (
        star["f_order"]
        .join(star["d_product"].select("product_id", "product_price"), "product_id")
        .groupBy("craftsman_id", _month_start("order_created_date").alias("month"))
        .agg(F.sum("product_price").alias("total"))
    )
    prev = monthly.select(
        "craftsman_id",
        F.add_months("month", 1).alias("month"),
        F.col("total").alias("prev_total"),
    )
    return monthly.join(prev, ["craftsman_id", "month"], "left").select(
        "craftsman_id",
        month_label("month").alias("report_period"),
        "total",
        "prev_total",
        ((F.col("total") - F.col("prev_total")) / F.col("prev_total")).alias("change_ratio"),
    )


def seller_repeat_buyer_rate(star: Star) -> DataFrame:
    pairs = star["f_order"].groupBy("craftsman_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("craftsman_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("n") >= 2).alias("repeat_buyers"),
        (F.count_if(F.col("n") >= 2) / F.count(F.lit(1))).alias("repeat_rate"),
        F.sum("n").alias("orders"),
    )


def _lag_days() -> F.Column:
    return days_between(F.to_date("load_dttm"), "order_created_date")


def late_order_alerts(star: Star, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Orders loaded more than ``after_days`` days after the start of their creation date."""
    facts = star["f_order"]
    limit = F.col("order_created_date").cast("timestamp_ntz") + F.make_interval(
        days=F.lit(after_days)
    )
    return facts.where(F.col("load_dttm") > limit).select(
        "order_id", "order_created_date", "load_dttm", _lag_days().alias("lag_days")
    )


def load_lag_by_month(star: Star, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    lagged = star["f_order"].select(
        month_label("order_created_date").alias("report_period"), _lag_days().alias("lag")
    )
    return lagged.groupBy("report_period").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("lag").alias("mean_lag"),
        F.percentile("lag", F.lit(0.5)).alias("median_lag"),
        F.max("lag").alias("max_lag"),
        (F.count_if(F.col("lag") > after_days) / F.count(F.lit(1))).alias("late_share"),
    )


def monthly_commission_reconciliation(star: Star) -> DataFrame:
    """Sum of per-seller rounded fees against the fee on each month's gross."""
    seller_months = (
        star["f_order"]
        .join(star["d_product"].select("product_id", "product_price"), "product_id")
        .join(star["d_customer"].select("customer_id"), "customer_id")
        .join(star["d_craftsman"].select("craftsman_id"), "craftsman_id")
        .groupBy("craftsman_id", month_label("order_created_date").alias("report_period"))
        .agg(total_price().alias("total"))
    )
    monthly = seller_months.groupBy("report_period").agg(
        F.sum("total").cast("decimal(30,0)").alias("gross"),
        F.sum(platform_fee(F.col("total"))).alias("fee_sum_of_sellers"),
        F.sum(net_of_fee(F.col("total"))).cast("decimal(25,2)").alias("net_sum_of_sellers"),
    )
    return monthly.select(
        "report_period",
        "gross",
        platform_fee(F.col("gross")).alias("fee_of_gross"),
        "fee_sum_of_sellers",
        "net_sum_of_sellers",
        (F.col("fee_sum_of_sellers") - platform_fee(F.col("gross"))).alias("rounding_gap"),
    )


def product_price_versions(star: Star) -> DataFrame:
    groups = (
        star["d_product"]
        .groupBy("product_name", "product_description")
        .agg(
            F.sort_array(F.collect_set("product_price")).alias("prices"),
            F.sort_array(F.collect_list("product_id")).alias("product_ids"),
        )
        .where(F.size("prices") >= 2)
    )
    orders_per_product = star["f_order"].groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    members = groups.select(
        "product_name", "product_description", F.explode("product_ids").alias("product_id")
    )
    orders = (
        members.join(orders_per_product, "product_id", "left")
        .groupBy("product_name", "product_description")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orders"))
    )
    return groups.join(orders, ["product_name", "product_description"]).select(
        "product_name", "product_description", "prices", "product_ids", "orders"
    )


# -- approximate monthly summaries ------------------------------------------------------

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch; the rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# The sketch rounds a quantile's rank up, which is far off in a month with few sellers.
# One of these smaller shares meets the rank below, whatever the number of sellers.
QUANTILE_SHIFTS = (0.0, 0.01, 0.02, 0.04, 0.08, 0.16)
# Categories with at least this share of a month's orders are reported.
TOP_CATEGORY_SHARE = 0.05


def approx_distinct_buyers_by_month(star: Star) -> DataFrame:
    return star["f_order"].groupBy(month_label("order_created_date").alias("report_period")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_buyers"),
    )


def approx_median_days_by_month(star: Star) -> DataFrame:
    done = star["f_order"].where(F.col("order_completion_date").isNotNull())
    return done.groupBy(month_label("order_created_date").alias("report_period")).agg(
        F.count(F.lit(1)).alias("completed"),
        F.percentile_approx(
            days_between("order_completion_date", "order_created_date"), 0.5, QUANTILE_ACCURACY
        )
        .cast("int")
        .alias("approx_median_days"),
    )


def approx_top_categories_by_month(star: Star, share: float = TOP_CATEGORY_SHARE) -> DataFrame:
    """Categories holding at least ``share`` of a month's orders.

    A month has few categories, so the per-(month, category) counts are exact
    and come from one grouped pass with map-side combining; the month total is
    a second aggregate of those counts.
    """
    counts = (
        star["f_order"]
        .join(star["d_product"].select("product_id", "product_type"), "product_id")
        .groupBy(month_label("order_created_date").alias("report_period"), "product_type")
        .agg(F.count(F.lit(1)).alias("approx_orders"))
    )
    totals = counts.groupBy("report_period").agg(F.sum("approx_orders").alias("_n"))
    return (
        counts.join(totals, "report_period")
        .where(F.col("approx_orders") >= F.lit(share) * F.col("_n"))
        .select("report_period", "product_type", "approx_orders")
    )


def approx_seller_revenue_quantiles(star: Star) -> DataFrame:
    revenue = (
        star["f_order"]
        .join(star["d_product"].select("product_id", "product_price"), "product_id")
        .groupBy("craftsman_id", month_label("order_created_date").alias("report_period"))
        .agg(F.sum("product_price").alias("revenue"))
    )
    shares = [q - shift for q in (0.5, 0.9, 0.99) for shift in QUANTILE_SHIFTS]

    def nearest(i: int) -> F.Column:
        """Of one quantile's estimates, the one whose rank is nearest to the quantile's place."""
        place = shares[i * len(QUANTILE_SHIFTS)] * F.col("sellers")
        tried = range(i * len(QUANTILE_SHIFTS), (i + 1) * len(QUANTILE_SHIFTS))
        ranks = [F.struct(F.abs(F.greatest(F.ceil(shares[k] * F.col("sellers")), F.lit(1)) - place), F.col("_all")[k].alias("value")) for k in tried]
        return F.array_min(F.array(*ranks))["value"]

    return (
        revenue.groupBy("report_period")
        .agg(F.count(F.lit(1)).alias("sellers"), F.percentile_approx("revenue", shares, QUANTILE_ACCURACY).alias("_all"))
        .withColumn("_q", F.array(nearest(0), nearest(1), nearest(2)))
        .select(
            "report_period",
            "sellers",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )


# -- jobs ---------------------------------------------------------------------------------


def _job(fn):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return fn(read_star(spark, folder))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


run_customer_lifetime_summary = _job(customer_lifetime_summary)
run_craftsman_revenue_trend = _job(craftsman_revenue_trend)
run_seller_repeat_buyer_rate = _job(seller_repeat_buyer_rate)
run_late_order_alerts = _job(late_order_alerts)
run_load_lag_by_month = _job(load_lag_by_month)
run_monthly_commission_reconciliation = _job(monthly_commission_reconciliation)
run_product_price_versions = _job(product_price_versions)
run_approx_distinct_buyers_by_month = _job(approx_distinct_buyers_by_month)
run_approx_median_days_by_month = _job(approx_median_days_by_month)
run_approx_top_categories_by_month = _job(approx_top_categories_by_month)
run_approx_seller_revenue_quantiles = _job(approx_seller_revenue_quantiles)
