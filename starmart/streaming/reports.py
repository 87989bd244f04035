"""Monthly reports kept current from the order fact read as a stream.

No month is ever closed: an order created in any past month may arrive late,
so nothing here uses an event-time watermark, and state is kept for every
month.

Sales by month keeps a small streaming aggregate keyed by (month, days to
complete): order counts, price and age sums and status counts.  Its size is
months times distinct day counts, however many orders arrive, and it holds
everything the report needs, including an exact median, which is read off
the per-month histogram of days.

The seller mart is refreshed per micro-batch: arriving facts are appended to
the stream's own copy of the fact, the seller-month groups they touch are
recomputed from all of their orders, and the results are merged into the
mart with ids kept, as the incremental refresh does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas
from starmart.defaults import AS_OF
from starmart.functions.measures import status_counts
from starmart.functions.scalar import age_years, days_between, month_label
from starmart.plans import incremental
from starmart.session import new_run_dir, stage
from starmart.sources.store import TableStore, read_star, table_path
from starmart.streaming.feeds import stream_table

HISTOGRAM_TABLE = "sales_histogram"


def sales_histogram(facts: DataFrame, star: dict[str, DataFrame], as_of: dt.date = AS_OF) -> DataFrame:
    """Aggregate of orders by (month, days to complete); works on streams and batches."""
    products = star["d_product"].select("product_id", "product_price")
    buyers = star["d_customer"].select("customer_id", age_years("customer_birthday", as_of).alias("customer_age"))
    sellers = star["d_craftsman"].select(
        "craftsman_id", age_years("craftsman_birthday", as_of).alias("craftsman_age")
    )
    detail = (
        facts.join(products, "product_id")
        .join(buyers, "customer_id")
        .join(sellers, "craftsman_id")
        .select(
            month_label("order_created_date").alias("report_period"),
            days_between("order_completion_date", "order_created_date").alias("days"),
            "order_id",
            "product_price",
            "order_status",
            "craftsman_age",
            "customer_age",
        )
    )
    return detail.groupBy("report_period", "days").agg(
        F.count("order_id").alias("n"),
        F.sum(F.col("product_price").cast("decimal(20,0)")).alias("price_sum"),
        F.sum("craftsman_age").alias("craftsman_age_sum"),
        F.sum("customer_age").alias("customer_age_sum"),
        *status_counts(),
    )


def report_from_histogram(hist: DataFrame) -> DataFrame:
    """The monthly sales report from the (month, days) histogram, exact median included."""
    completed = hist.where(F.col("days").isNotNull())
    w = Window.partitionBy("report_period").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    cum = completed.select("report_period", "days", "n", F.sum("n").over(w).alias("cum"))
    total = cum.groupBy("report_period").agg(F.sum("n").alias("_c"))
    ranked = cum.join(total, "report_period").select(
        "report_period",
        "days",
        "cum",
        # 1-based ranks of the two middle values (equal when the count is odd).
        F.floor((F.col("_c") + 1) / 2).alias("_lo"),
        F.ceil((F.col("_c") + 1) / 2).alias("_hi"),
    )
    medians = ranked.groupBy("report_period").agg(
        ((F.min(F.when(F.col("cum") >= F.col("_lo"), F.col("days")))
          + F.min(F.when(F.col("cum") >= F.col("_hi"), F.col("days")))) / 2.0).alias("median_days_complete_orders")
    )
    months = hist.groupBy("report_period").agg(
        F.sum("price_sum").cast("decimal(30,0)").alias("total_money"),
        F.sum("n").alias("total_products"),
        (F.sum("craftsman_age_sum") / F.sum("n")).alias("avg_age_craftsman"),
        (F.sum("customer_age_sum") / F.sum("n")).alias("avg_age_customer"),
        *[F.sum(c).alias(c) for c in
          ["count_order_created", "count_order_in_progress", "count_order_delivery", "count_order_done", "count_order_not_done"]],
        (F.sum(F.col("days") * F.col("n")) / F.sum(F.when(F.col("days").isNotNull(), F.col("n")))).alias(
            "avg_days_complete_orders"
        ),
    )
    return (
        months.join(medians, "report_period", "left")
        .select(*schemas.ORDERS_REPORT.fieldNames())
        .orderBy("total_money", "report_period")
    )


def start_sales_by_month(
    spark: SparkSession,
    facts_path: str,
    star: dict[str, DataFrame],
    store: TableStore,
    checkpoint: str,
    as_of: dt.date = AS_OF,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the (month, days) aggregate of the streamed fact in ``store``; complete mode, small state."""
    facts = stream_table(spark, facts_path, schemas.F_ORDER, max_files_per_trigger)
    hist = sales_histogram(facts, star, as_of)

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write(HISTOGRAM_TABLE, batch.repartition(1))

    return (
        hist.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_stream_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    run = new_run_dir(spark, "stream-sales")
    store = TableStore(spark, f"{run}/tables")
    query = start_sales_by_month(spark, table_path(folder, "f_order"), star, store, f"{run}/checkpoint")
    query.awaitTermination()
    return report_from_histogram(store.read(HISTOGRAM_TABLE, schema=None))


# -- seller mart per micro-batch ----------------------------------------------------------------


def start_craftsman_mart(
    spark: SparkSession,
    facts_path: str,
    star: dict[str, DataFrame],
    store: TableStore,
    run: str,
    as_of: dt.date = AS_OF,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the seller mart in ``store`` from the streamed fact; dimensions are read whole."""
    spec = incremental.CRAFTSMAN_MART
    arrived_dir = f"{run}/arrived"
    facts = stream_table(spark, facts_path, schemas.F_ORDER, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        folder = f"{arrived_dir}/batch={batch_id:012d}"
        batch.withColumn("month", month_label("order_created_date")).write.mode("overwrite").partitionBy("month").parquet(folder)
        schema = schemas.struct([*schemas.F_ORDER.fields, T.StructField("month", T.StringType())])
        groups = (
            spark.read.schema(schema)
            .parquet(folder)
            .select("craftsman_id", F.col("month").alias("report_period"))
            .distinct()
            .withColumn("kind", F.lit("new"))
            .withColumn("delta_orders", F.lit(0))
        )
        # Only the months of this batch are read of what has arrived before.
        months = [r[0] for r in groups.select("report_period").distinct().collect()]
        arrived = spark.read.schema(schema).parquet(arrived_dir).where(F.col("month").isin(months))
        current = {**star, "f_order": arrived.select(*schemas.F_ORDER.fieldNames())}
        recomputed = stage(
            spec.build(
                incremental.affected_orders(current, groups, spec), as_of, restrict=incremental.recompute_scope(groups, spec)
            ),
            "recomputed",
        )
        incremental.refuse_broken_rows(recomputed, spec)
        incremental.store_mart(store, spec, recomputed)

    return (
        facts.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def run_stream_craftsman_mart(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    run = new_run_dir(spark, "stream-mart")
    store = TableStore(spark, f"{run}/tables")
    query = start_craftsman_mart(spark, table_path(folder, "f_order"), star, store, run)
    query.awaitTermination()
    return store.read(incremental.CRAFTSMAN_MART.mart).select(*schemas.CRAFTSMAN_REPORT.fieldNames())
