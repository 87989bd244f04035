"""Order feeds read as streams, conformed as they arrive.

The four order tables are read with the file stream source (a new file in a
feed folder is new data); the lookup tables they join to (catalogue, seller
and buyer tables) are reference data read whole as batch frames, so each
conforming step is a stream-static inner join.  The union of the four
conformed streams carries a content key: the SHA-256 digest of the row's
canonical JSON.  Deduplicating on that key keeps 32 bytes of state per
distinct row instead of the whole row (descriptions run to thousands of
characters), with a collision chance far below any hardware error rate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart import schemas
from starmart.sources import conform
from starmart.sources.store import is_directory, read_source, table_path

ORDER_FEEDS = [
    "craft_market_wide",
    "craft_market_orders_customers",
    "craft_market_orders",
    "craft_products_orders",
]
REFERENCE_TABLES = [
    "craft_market_masters_products",
    "craft_market_craftsmans",
    "craft_market_customers",
    "external_customers",
]
ROW_KEY = "_row_key"


def stream_table(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet table as a stream: a folder of files, or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def order_feeds(
    spark: SparkSession, paths: dict[str, str], max_files_per_trigger: int | None = None
) -> dict[str, DataFrame]:
    return {
        name: stream_table(spark, paths[name], schemas.SOURCES[name], max_files_per_trigger)
        for name in ORDER_FEEDS
    }


def feed_paths(folder: str) -> dict[str, str]:
    """Paths of the order tables stored in ``folder``."""
    return {name: table_path(folder, name) for name in ORDER_FEEDS}


def reference_data(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, folder, name) for name in REFERENCE_TABLES}


def conformed_stream(feeds: dict[str, DataFrame], reference: dict[str, DataFrame]) -> DataFrame:
    """All four systems' arriving orders in the 19-column order shape."""
    parts = [
        conform.conform_wide_source(feeds["craft_market_wide"]),
        conform.conform_catalog_source(
            reference["craft_market_masters_products"], feeds["craft_market_orders_customers"]
        ),
        conform.conform_normalized_source(
            feeds["craft_market_orders"],
            reference["craft_market_craftsmans"],
            reference["craft_market_customers"],
        ),
        conform.conform_external_source(feeds["craft_products_orders"], reference["external_customers"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def distinct_stream(conformed: DataFrame) -> DataFrame:
    """Each distinct conformed row once, over the whole life of the stream."""
    return conformed.withColumn(ROW_KEY, conform.row_digest()).dropDuplicates([ROW_KEY]).drop(ROW_KEY)
