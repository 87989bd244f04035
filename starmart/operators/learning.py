"""Learning from order history: completion time and category revenue.

Completion time.  The quality measure is the mean absolute error, whose best
constant is the median, so every candidate predicts medians: the median of
all training labels, the median per product category, and a gradient-boosted
tree fitted with absolute loss (Spark MLlib) on product, price, month and
ages.  The candidate is chosen on a validation window that follows the
training window in time; the tree must beat the simpler medians by a margin
to be chosen, which protects against fitting noise.  The chosen model is
then refitted on all training rows.

Revenue forecast.  A least-squares trend per category is fitted over the
last months of history from grouped sums (n, Σt, Σy, Σt², Σty), one
aggregate for all categories, and extended a few months ahead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.defaults import AS_OF
from starmart.functions.scalar import age_years, days_between, month_label
from starmart.session import stage

Star = dict[str, DataFrame]

# The tree must improve the validation error by this fraction to be chosen.
TREE_MARGIN = 0.01


def completion_examples(star: Star, as_of: dt.date = AS_OF) -> DataFrame:
    """Completed orders with their label and features; dimensions joined where present."""
    facts = star["f_order"].where(F.col("order_completion_date").isNotNull())
    products = star["d_product"].select("product_id", "product_type", "product_price")
    sellers = star["d_craftsman"].select(
        "craftsman_id", age_years("craftsman_birthday", as_of).alias("craftsman_age")
    )
    buyers = star["d_customer"].select(
        "customer_id", age_years("customer_birthday", as_of).alias("customer_age")
    )
    return (
        facts.join(products, "product_id", "left")
        .join(sellers, "craftsman_id", "left")
        .join(buyers, "customer_id", "left")
        .select(
            "order_id",
            "order_created_date",
            F.coalesce("product_type", F.lit("")).alias("product_type"),
            F.coalesce(F.col("product_price").cast("double"), F.lit(0.0)).alias("price"),
            F.month("order_created_date").cast("double").alias("month"),
            F.coalesce(F.col("craftsman_age").cast("double"), F.lit(-1.0)).alias("craftsman_age"),
            F.coalesce(F.col("customer_age").cast("double"), F.lit(-1.0)).alias("customer_age"),
            days_between("order_completion_date", "order_created_date").cast("double").alias("label"),
        )
    )


def _median(df: DataFrame, by: list[str]) -> DataFrame:
    return df.groupBy(*by).agg(F.percentile("label", F.lit(0.5)).alias("_m"))


class _GlobalMedian:
    name = "global_median"

    def fit(self, train: DataFrame):
        self.value = float(train.agg(F.percentile("label", F.lit(0.5))).first()[0] or 0.0)
        return self

    def predict(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("prediction", F.lit(self.value))


class _CategoryMedian:
    name = "category_median"

    def fit(self, train: DataFrame):
        self.by_type = stage(_median(train, ["product_type"]), "medians")
        self.fallback = _GlobalMedian().fit(train).value
        return self

    def predict(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.by_type, "product_type", "left").withColumn(
            "prediction", F.coalesce("_m", F.lit(self.fallback))
        ).drop("_m")


class _Tree:
    name = "gbt_absolute"

    def fit(self, train: DataFrame):
        # A category counts by its usual time, so there can be any number of them.
        self.usual = _CategoryMedian().fit(train)
        features = VectorAssembler(
            inputCols=["type_days", "price", "month", "craftsman_age", "customer_age"],
            outputCol="features",
        )
        gbt = GBTRegressor(lossType="absolute", maxIter=20, maxDepth=4, seed=7)
        self.model = Pipeline(stages=[features, gbt]).fit(self._with_days(train))
        return self

    def predict(self, rows: DataFrame) -> DataFrame:
        return self.model.transform(self._with_days(rows)).drop("type_days", "features")

    def _with_days(self, rows: DataFrame) -> DataFrame:
        return self.usual.predict(rows).withColumnRenamed("prediction", "type_days")


def _mae(model, rows: DataFrame) -> float:
    return float(model.predict(rows).agg(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0])


def choose_completion_model(train: DataFrame, validate_from: dt.date):
    """Fit the candidates on rows before ``validate_from`` and pick by validation error."""
    early = train.where(F.col("order_created_date") < F.lit(validate_from))
    late = train.where(F.col("order_created_date") >= F.lit(validate_from))
    if late.limit(1).count() == 0 or early.limit(1).count() == 0:
        return _CategoryMedian, {}
    scores = {}
    for cls in (_CategoryMedian, _Tree):
        scores[cls] = _mae(cls().fit(early), late)
    chosen = _Tree if scores[_Tree] < scores[_CategoryMedian] * (1 - TREE_MARGIN) else _CategoryMedian
    return chosen, {c.name: s for c, s in scores.items()}


def predict_completion_days(
    star: Star,
    split: dt.date = dt.date(2023, 7, 1),
    validation_months: int = 6,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """Predicted days to complete for completed orders created on or after ``split``."""
    examples = stage(completion_examples(star, as_of), "examples")
    train = examples.where(F.col("order_created_date") < F.lit(split))
    month = split.month - validation_months
    validate_from = dt.date(split.year + (month - 1) // 12, (month - 1) % 12 + 1, 1)
    chosen, _scores = choose_completion_model(train, validate_from)
    model = chosen().fit(train)
    target = examples.where(F.col("order_created_date") >= F.lit(split))
    return model.predict(target).select("order_id", F.col("prediction").cast("double").alias("predicted_days"))


# -- revenue forecast ------------------------------------------------------------------------

FORECAST_HISTORY_MONTHS = 12
FORECAST_HORIZON = 3


def monthly_category_revenue(star: Star) -> DataFrame:
    return (
        star["f_order"]
        .join(star["d_product"].select("product_id", "product_type", "product_price"), "product_id")
        .groupBy("product_type", F.trunc("order_created_date", "month").alias("month"))
        .agg(F.sum("product_price").alias("revenue"))
    )


def forecast_monthly_revenue(
    star: Star, history_months: int = FORECAST_HISTORY_MONTHS, horizon: int = FORECAST_HORIZON
) -> DataFrame:
    """Linear-trend forecast of each category's revenue for the months after the last one."""
    monthly = monthly_category_revenue(star)
    last = monthly.agg(F.max("month")).first()[0]
    if last is None:
        return monthly.sparkSession.createDataFrame(
            [], "product_type string, report_period string, forecast_revenue double, history_months bigint, trend_per_month double"
        )
    first = F.add_months(F.lit(last), -(history_months - 1))
    t = F.months_between("month", F.lit(last)).cast("double")
    recent = monthly.where(F.col("month") >= first).select(
        "product_type", t.alias("t"), F.col("revenue").cast("double").alias("y")
    )
    fit = recent.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    coef = fit.select("product_type", "n", "st", "sy", slope.alias("b")).select(
        "product_type", "n", "b", ((F.col("sy") - F.col("b") * F.col("st")) / F.col("n")).alias("a")
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    return coef.select("*", steps.alias("h")).select(
        "product_type",
        month_label(F.add_months(F.lit(last), F.col("h"))).alias("report_period"),
        F.greatest(F.col("a") + F.col("b") * F.col("h"), F.lit(0.0)).alias("forecast_revenue"),
        F.col("n").alias("history_months"),
        F.col("b").alias("trend_per_month"),
    )
