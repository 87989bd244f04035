"""Sales views for dashboards and the shop: subtotals, buyer cohorts and products bought by the same people.

Each view first reduces the orders to small counted groups.  Subtotals and cohorts are
then computed from those groups, so the orders themselves are never repeated once per subtotal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.measures import total_price
from starmart.functions.scalar import days_between, month_label
from starmart.session import stage
from starmart.sources.store import read_star

DIMENSIONS = ["report_period", "product_type", "order_status"]

#: A pair of products is listed from this many common buyers on.
LEAST_COMMON_BUYERS = 3
LONGEST_LIST = 10
#: Buyers of more products than this bring too many pairs to list them all.
BUSY_BUYER = 1_000


def sales_cube(star: dict[str, DataFrame]) -> DataFrame:
    """Orders, revenue, buyers, sellers and median completion days for every subset of three dimensions.

    A dimension that is summed over is null.  Sums and medians come from a count per number of
    days, and distinct counts from distinct ids per finest group.
    """
    orders = star["f_order"].join(star["d_product"].select("product_id", "product_price", "product_type"), "product_id").select(
        month_label("order_created_date").alias("report_period"), "product_type", "order_status", "product_price",
        "customer_id", "craftsman_id", days_between("order_completion_date", "order_created_date").alias("days"),
    )
    by_days = orders.groupBy(*DIMENSIONS, "days").agg(F.count(F.lit(1)).alias("n"), total_price().alias("revenue"))
    cube = by_days.cube(*DIMENSIONS).agg(
        F.grouping_id().alias("level"), F.sum("n").alias("orders"), F.sum("revenue").cast("decimal(30,0)").alias("revenue"),
        F.percentile("days", F.lit(0.5), F.col("n")).alias("median_days"),
    )
    for id_col, name in (("customer_id", "buyers"), ("craftsman_id", "sellers")):
        ids = orders.select(*DIMENSIONS, id_col).distinct()
        counts = ids.cube(*DIMENSIONS).agg(F.grouping_id().alias("_level"), F.count_distinct(id_col).alias(name))
        counts = counts.withColumnsRenamed({d: f"_{d}" for d in DIMENSIONS})
        same = F.col("level") == F.col("_level")
        for d in DIMENSIONS:
            same &= F.col(d).eqNullSafe(F.col(f"_{d}"))
        cube = cube.join(counts, same).drop("_level", *[f"_{d}" for d in DIMENSIONS])
    return cube.select(*DIMENSIONS, "orders", "revenue", "buyers", "sellers", "median_days")


def buyer_cohort_retention(star: dict[str, DataFrame]) -> DataFrame:
    """Buyers by the month of their first order: how many order again, and what they have spent so far."""
    month = F.trunc("order_created_date", "month").alias("month")
    active = (
        star["f_order"].join(star["d_product"].select("product_id", "product_price"), "product_id")
        .groupBy("customer_id", month).agg(total_price().alias("revenue"))
    )
    active = stage(active, "buyer-months")
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    months = active.join(first, "customer_id").groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("revenue").cast("decimal(30,0)").alias("revenue")
    )
    # Few rows from here on: one per pair of months.
    of_cohort = Window.partitionBy("cohort")
    so_far = of_cohort.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("buyers"))).over(of_cohort)
    return months.select(
        month_label("cohort").alias("cohort"),
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        size.alias("cohort_size"), "buyers", (F.col("buyers") / size).alias("retention"), "revenue",
        F.sum("revenue").over(so_far).cast("decimal(30,0)").alias("cumulative_revenue"),
    )


def _buyers_of_products(star: dict[str, DataFrame]) -> DataFrame:
    """Distinct products and buyers, a product at several prices counting as one, with the buyer's number of products."""
    named = star["d_product"].select("product_id", "product_name", "product_description")
    shown = named.groupBy(F.col("product_name").alias("_n"), F.col("product_description").alias("_d")).agg(F.min("product_id").alias("product"))
    same = F.col("product_name").eqNullSafe(F.col("_n")) & F.col("product_description").eqNullSafe(F.col("_d"))
    ids = named.join(shown, same).select("product_id", "product")
    bought = stage(star["f_order"].join(ids, "product_id").select("product", F.col("customer_id").alias("buyer")).distinct(), "bought")
    return stage(bought.join(bought.groupBy("buyer").agg(F.count(F.lit(1)).alias("products")), "buyer"), "buyers")


def _busiest_buyers(bought: DataFrame) -> DataFrame:
    """Of each product, the ``top`` one or two of its buyers with the most products, if over ``BUSY_BUYER``."""
    busy, rank = stage(bought.where(F.col("products") > BUSY_BUYER), "busy"), F.struct("products", "buyer")
    first = busy.groupBy("product").agg(F.max(rank).alias("first"))
    second = busy.join(first, "product").where(rank < F.col("first")).groupBy("product").agg(F.max(rank).alias("second"))
    return stage(first.join(second, "product", "left").select("product", F.array_compact(F.array("first.buyer", "second.buyer")).alias("top")), "busiest")


def also_bought_products(star: dict[str, DataFrame]) -> DataFrame:
    """For each product, up to ten others with the most similar sets of buyers.

    Buyers of very many products would bring by far the most pairs.  But two products with three common
    buyers share one who is not among the two busiest buyers of either.  Pairs are therefore searched
    without those two, if they are that busy; they are looked up for the pairs found, so counts are exact.
    """
    bought = _buyers_of_products(star)
    busiest = _busiest_buyers(bought)
    rest = bought.select("product", "buyer").join(busiest.select("product", F.explode("top").alias("buyer")), ["product", "buyer"], "left_anti")

    a, b = rest.withColumnRenamed("product", "a"), rest.withColumnRenamed("product", "b")
    pairs = a.join(b, "buyer").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"))
    for side in "ab":
        top = F.coalesce(f"_top_{side}", F.array().cast("array<long>")).alias(f"top_{side}")
        pairs = pairs.join(busiest.select(F.col("product").alias(side), F.col("top").alias(f"_top_{side}")), side, "left").select("*", top).drop(f"_top_{side}")
    unsure = F.size("top_a") + F.size("top_b")
    pairs = stage(pairs.where(F.col("common") + unsure >= LEAST_COMMON_BUYERS), "pairs")
    asked = F.concat(
        F.transform("top_a", lambda buyer: F.struct(F.col("b").alias("product"), buyer.alias("buyer"))),
        F.transform(F.array_except("top_b", "top_a"), lambda buyer: F.struct(F.col("a").alias("product"), buyer.alias("buyer"))),
    )
    found = pairs.select("a", "b", F.inline(asked)).join(bought.select("product", "buyer"), ["product", "buyer"])
    looked_up = (
        pairs.where(unsure > 0).select("a", "b", "common").unionByName(found.select("a", "b", F.lit(1).cast("long").alias("common")))
        .groupBy("a", "b").agg(F.sum("common").alias("common"))
    )
    counted = pairs.where(unsure == 0).select("a", "b", "common").unionByName(looked_up).withColumnRenamed("common", "common_buyers")
    counted = counted.where(F.col("common_buyers") >= LEAST_COMMON_BUYERS)
    sizes = stage(bought.groupBy("product").agg(F.count(F.lit(1)).alias("n")), "sizes")
    for side in "ab":
        counted = counted.join(sizes.select(F.col("product").alias(side), F.col("n").alias(f"n_{side}")), side)
    similarity = F.col("common_buyers") / (F.col("n_a") + F.col("n_b") - F.col("common_buyers"))
    both = F.array(*[F.struct(F.col(x).alias("product_id"), F.col(y).alias("also_bought_id")) for x, y in ("ab", "ba")])
    listed = counted.select(F.inline(both), "common_buyers", similarity.alias("similarity"))
    best_first = Window.partitionBy("product_id").orderBy(F.desc("similarity"), F.desc("common_buyers"), "also_bought_id")
    ranked = listed.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= LONGEST_LIST)
    return ranked.select("product_id", "rank", "also_bought_id", "common_buyers", "similarity")


def run_sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by month, category and status with all subtotals, over the star in ``folder``."""
    return sales_cube(read_star(spark, folder))


def run_buyer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention and revenue of each buyer cohort, over the star in ``folder``."""
    return buyer_cohort_retention(read_star(spark, folder))


def run_also_bought_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products that buyers of each product also bought, over the star in ``folder``."""
    return also_bought_products(read_star(spark, folder))
