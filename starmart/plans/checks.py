"""Data-quality jobs over stored star tables and raw source extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import quality
from starmart.session import stage
from starmart.sources import conform
from starmart.sources.store import read_sources, read_star

# Dimension rows loaded before this time are the default purge request.
PURGE_BEFORE = dt.datetime(2022, 1, 1)


def run_check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(read_star(spark, folder))


def run_check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_primary_keys(read_star(spark, folder))


def run_duplicate_natural_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_natural_keys(read_star(spark, folder))


def run_check_price_positive(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_price_positive(read_star(spark, folder)["d_product"])


def run_check_status_domain(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_status_domain(read_star(spark, folder)["f_order"])


def run_check_date_order(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_date_order(read_star(spark, folder)["f_order"])


def run_check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(read_star(spark, folder))


def run_check_delete_restrict(spark: SparkSession, folder: str, before: dt.datetime = PURGE_BEFORE) -> DataFrame:
    return quality.check_delete_restrict(read_star(spark, folder), before)


def run_unreferenced_dimension_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unreferenced_dimension_rows(read_star(spark, folder))


def run_completion_status_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.completion_status_mismatch(read_star(spark, folder)["f_order"])


def run_source_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.source_quality_report(read_sources(spark, folder))


# -- conforming, one source system at a time ------------------------------------------


def run_conform_wide_source(spark: SparkSession, folder: str) -> DataFrame:
    s = read_sources(spark, folder)
    return conform.conform_wide_source(s["craft_market_wide"])


def run_conform_catalog_source(spark: SparkSession, folder: str) -> DataFrame:
    s = read_sources(spark, folder)
    return conform.conform_catalog_source(
        s["craft_market_masters_products"], s["craft_market_orders_customers"]
    )


def run_conform_normalized_source(spark: SparkSession, folder: str) -> DataFrame:
    s = read_sources(spark, folder)
    return conform.conform_normalized_source(
        s["craft_market_orders"], s["craft_market_craftsmans"], s["craft_market_customers"]
    )


def run_conform_external_source(spark: SparkSession, folder: str) -> DataFrame:
    s = read_sources(spark, folder)
    return conform.conform_external_source(s["craft_products_orders"], s["external_customers"])


def run_union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct rows of all sources, stored once for the steps that follow."""
    return stage(conform.union_sources(read_sources(spark, folder)), "batch")


def run_source_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return conform.source_orphans(read_sources(spark, folder))
