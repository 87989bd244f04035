"""Conform the four order systems to the common 19-column order row.

System 1 sends one denormalized row per order.  System 2 sends orders with
buyer columns and a separate seller-product catalogue.  System 3 is
normalized into orders, sellers and buyers.  The external system sends
orders with seller and product columns and a separate buyer table.  Each
conforming step is an inner equi-join and a projection; rows whose
catalogue entry, seller or buyer is missing drop out (``source_orphans``
lists them) and repeated lookup rows multiply order rows, as a relational
join does.

The lookup tables grow with the data, so no join is forced to broadcast;
adaptive execution broadcasts them while they are small and otherwise splits
the partition of a hot seller key in a sort-merge join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas

ORDER_COLS = [f.name for f in schemas.ORDER_FIELDS]
CRAFTSMAN_COLS = [f.name for f in schemas.CRAFTSMAN_FIELDS]
PRODUCT_COLS = [f.name for f in schemas.PRODUCT_FIELDS]
CUSTOMER_COLS = [f.name for f in schemas.CUSTOMER_FIELDS]


def _from(alias: str, cols: list[str]) -> list:
    return [F.col(f"{alias}.{c}").alias(c) for c in cols]


def conform_wide_source(wide: DataFrame) -> DataFrame:
    """System 1: already one row per order; only the column order is fixed."""
    return wide.select(*schemas.WIDE_COLUMNS)


def conform_catalog_source(masters_products: DataFrame, orders_customers: DataFrame) -> DataFrame:
    """System 2: orders joined to the catalogue on (product_id, craftsman_id)."""
    o = orders_customers.alias("o")
    m = masters_products.alias("m")
    cond = (F.col("o.product_id") == F.col("m.product_id")) & (
        F.col("o.craftsman_id") == F.col("m.craftsman_id")
    )
    return o.join(m, cond, "inner").select(
        *_from("o", ORDER_COLS),
        *_from("m", CRAFTSMAN_COLS),
        *_from("m", PRODUCT_COLS),
        *_from("o", CUSTOMER_COLS),
    )


def conform_normalized_source(
    orders: DataFrame, craftsmans: DataFrame, customers: DataFrame
) -> DataFrame:
    """System 3: orders joined to its seller table and its buyer table."""
    o = orders.alias("o")
    s = craftsmans.alias("s")
    c = customers.alias("c")
    return (
        o.join(s, F.col("o.craftsman_id") == F.col("s.craftsman_id"), "inner")
        .join(c, F.col("o.customer_id") == F.col("c.customer_id"), "inner")
        .select(
            *_from("o", ORDER_COLS),
            *_from("s", CRAFTSMAN_COLS),
            *_from("o", PRODUCT_COLS),
            *_from("c", CUSTOMER_COLS),
        )
    )


def conform_external_source(products_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """External system: orders joined to its buyer table."""
    o = products_orders.alias("o")
    c = customers.alias("c")
    return o.join(c, F.col("o.customer_id") == F.col("c.customer_id"), "inner").select(
        *_from("o", ORDER_COLS),
        *_from("o", CRAFTSMAN_COLS),
        *_from("o", PRODUCT_COLS),
        *_from("c", CUSTOMER_COLS),
    )


def conform_all(sources: dict[str, DataFrame]) -> list[DataFrame]:
    """The four conformed order streams, in system order."""
    return [
        conform_wide_source(sources["craft_market_wide"]),
        conform_catalog_source(
            sources["craft_market_masters_products"], sources["craft_market_orders_customers"]
        ),
        conform_normalized_source(
            sources["craft_market_orders"],
            sources["craft_market_craftsmans"],
            sources["craft_market_customers"],
        ),
        conform_external_source(sources["craft_products_orders"], sources["external_customers"]),
    ]


def row_digest(columns: list[str] = schemas.WIDE_COLUMNS) -> Column:
    """A 32-byte digest of a row; equal rows, nulls included, have equal ones."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def all_orders(sources: dict[str, DataFrame]) -> DataFrame:
    """The conformed rows of the four systems, repeats included."""
    return reduce(DataFrame.unionByName, conform_all(sources))


def union_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """The batch: one row per distinct 19-column tuple over the four systems.

    ``distinct`` compares nulls as equal and leaves text as sent, so rows that
    differ only in case or a trailing space stay apart.  Spark plans it as a
    hash aggregate with a partial step before the exchange, which removes
    repeats inside each task before anything is shuffled.
    """
    return all_orders(sources).distinct()


def source_orphans(sources: dict[str, DataFrame]) -> DataFrame:
    """Source order rows that the conforming inner joins drop, with the reason."""
    oc = sources["craft_market_orders_customers"]
    catalogue = sources["craft_market_masters_products"].select("product_id", "craftsman_id").distinct()
    so = sources["craft_market_orders"]
    sellers3 = sources["craft_market_craftsmans"].select("craftsman_id").distinct()
    buyers3 = sources["craft_market_customers"].select("customer_id").distinct()
    ext = sources["craft_products_orders"]
    buyers4 = sources["external_customers"].select("customer_id").distinct()

    def tag(df: DataFrame, table: str, reason: str) -> DataFrame:
        return df.select(
            F.lit(table).alias("source_table"), "order_id", F.lit(reason).alias("reason")
        )

    parts = [
        tag(oc.join(catalogue, ["product_id", "craftsman_id"], "left_anti"),
            "craft_market_orders_customers", "no_catalogue"),
        tag(so.join(sellers3, "craftsman_id", "left_anti"), "craft_market_orders", "no_seller"),
        tag(so.join(buyers3, "customer_id", "left_anti"), "craft_market_orders", "no_buyer"),
        tag(ext.join(buyers4, "customer_id", "left_anti"), "craft_products_orders", "no_buyer"),
    ]
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("source_table", "order_id", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
