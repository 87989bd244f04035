"""Jobs that link buyer records into persons and learn from order history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import learning
from starmart.operators.components import connected_components
from starmart.sources import conform
from starmart.sources.store import read_sources, read_star


def email_key(email) -> F.Column:
    """An email trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))


def resolve_customer_identities(union: DataFrame) -> DataFrame:
    """Buyer records (id, email) linked into persons through shared ids and normalized emails.

    Records with the same id are one node of a graph; an email shared by several ids links each of
    them to the smallest.  A person is a connected component, named by its smallest id.
    """
    records = union.where(F.col("customer_email").isNotNull()).select("customer_id", "customer_email").distinct()
    by_email = records.select("customer_id", email_key(F.col("customer_email")).alias("key"))
    links = by_email.join(by_email.groupBy("key").agg(F.min("customer_id").alias("first_id")), "key")
    persons = connected_components(links, "customer_id", "first_id")
    labels = records.join(persons, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", "customer_email", F.coalesce("component", "customer_id").alias("person_id")
    )
    sizes = labels.groupBy("person_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "person_id").select("customer_id", "customer_email", "person_id", "group_size")


def run_resolve_customer_identities(spark: SparkSession, folder: str) -> DataFrame:
    return resolve_customer_identities(conform.union_sources(read_sources(spark, folder)))


def run_predict_completion_days(spark: SparkSession, folder: str) -> DataFrame:
    return learning.predict_completion_days(read_star(spark, folder))


def run_forecast_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return learning.forecast_monthly_revenue(read_star(spark, folder))
