"""Declared schemas of the marketplace warehouse.

Every table that the library reads or writes has a fixed ``StructType`` here,
so sources are read without schema inference and written tables keep their
types from run to run.  Each field carries a ``comment`` in its metadata; the
description survives a Parquet round trip and is what ``create_warehouse_tables``
attaches to every column.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
STRING = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
BOOL = T.BooleanType()


def dec(precision: int, scale: int) -> T.DecimalType:
    return T.DecimalType(precision, scale)


def _f(name: str, dtype: T.DataType, comment: str, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable, {"comment": comment})


# Column descriptions shared by sources, the star and the marts.
ORDER_FIELDS = [
    _f("order_id", LONG, "Order identifier"),
    _f("order_created_date", DATE, "Date the order was placed"),
    _f("order_completion_date", DATE, "Date the order was completed; null while open"),
    _f("order_status", STRING, "Order status: created, in progress, delivery or done"),
]
CRAFTSMAN_FIELDS = [
    _f("craftsman_id", LONG, "Seller identifier"),
    _f("craftsman_name", STRING, "Seller full name"),
    _f("craftsman_address", STRING, "Seller address"),
    _f("craftsman_birthday", DATE, "Seller date of birth"),
    _f("craftsman_email", STRING, "Seller email"),
]
PRODUCT_FIELDS = [
    _f("product_id", LONG, "Product identifier"),
    _f("product_name", STRING, "Product name"),
    _f("product_description", STRING, "Product description"),
    _f("product_type", STRING, "Product category"),
    _f("product_price", LONG, "Product price in whole currency units"),
]
CUSTOMER_FIELDS = [
    _f("customer_id", LONG, "Buyer identifier"),
    _f("customer_name", STRING, "Buyer full name"),
    _f("customer_address", STRING, "Buyer address"),
    _f("customer_birthday", DATE, "Buyer date of birth"),
    _f("customer_email", STRING, "Buyer email"),
]
LOAD_FIELD = _f("load_dttm", TS, "Time of the load that last inserted or touched the row")
VALID_FROM = _f("valid_from", TS, "Time of the load from which this version held")

_BY_NAME = {f.name: f for f in ORDER_FIELDS + CRAFTSMAN_FIELDS + PRODUCT_FIELDS + CUSTOMER_FIELDS}


def _pick(*names: str) -> list[T.StructField]:
    return [_BY_NAME[n] for n in names]


def struct(fields: list[T.StructField]) -> T.StructType:
    return T.StructType(list(fields))


# The common 19-column order row that every source system is conformed to.
WIDE = struct(ORDER_FIELDS + CRAFTSMAN_FIELDS + PRODUCT_FIELDS + CUSTOMER_FIELDS)
WIDE_COLUMNS = WIDE.fieldNames()

SOURCES: dict[str, T.StructType] = {
    "craft_market_wide": WIDE,
    "craft_market_masters_products": struct(CRAFTSMAN_FIELDS + PRODUCT_FIELDS),
    "craft_market_orders_customers": struct(
        ORDER_FIELDS + _pick("product_id", "craftsman_id") + CUSTOMER_FIELDS
    ),
    "craft_market_orders": struct(
        ORDER_FIELDS + PRODUCT_FIELDS + _pick("craftsman_id", "customer_id")
    ),
    "craft_market_craftsmans": struct(CRAFTSMAN_FIELDS),
    "craft_market_customers": struct(CUSTOMER_FIELDS),
    "craft_products_orders": struct(
        ORDER_FIELDS + CRAFTSMAN_FIELDS + PRODUCT_FIELDS + _pick("customer_id")
    ),
    "external_customers": struct(CUSTOMER_FIELDS),
}

def _nn(fields: list[T.StructField], nullable: set[str] = frozenset()) -> list[T.StructField]:
    return [T.StructField(f.name, f.dataType, f.name in nullable, f.metadata) for f in fields]


D_CRAFTSMAN = struct(_nn(CRAFTSMAN_FIELDS + [LOAD_FIELD]))
D_CUSTOMER = struct(_nn(CUSTOMER_FIELDS + [LOAD_FIELD]))
D_PRODUCT = struct(_nn(PRODUCT_FIELDS + [LOAD_FIELD]))
F_ORDER = struct(
    _nn(
        [
            _f("order_id", LONG, "Order surrogate key"),
            _f("product_id", LONG, "Product surrogate key, references d_product"),
            _f("craftsman_id", LONG, "Seller surrogate key, references d_craftsman"),
            _f("customer_id", LONG, "Buyer surrogate key, references d_customer"),
        ]
        + _pick("order_created_date", "order_completion_date", "order_status")
        + [LOAD_FIELD],
        nullable={"order_completion_date"},
    )
)

STAR: dict[str, T.StructType] = {
    "d_craftsman": D_CRAFTSMAN,
    "d_customer": D_CUSTOMER,
    "d_product": D_PRODUCT,
    "f_order": F_ORDER,
}

# Surrogate key and natural key of each star table.
STAR_ID = {
    "d_craftsman": "craftsman_id",
    "d_customer": "customer_id",
    "d_product": "product_id",
    "f_order": "order_id",
}
NATURAL_KEYS = {
    "d_craftsman": ["craftsman_name", "craftsman_email"],
    "d_customer": ["customer_name", "customer_email"],
    "d_product": ["product_name", "product_description", "product_price"],
    "f_order": ["product_id", "craftsman_id", "customer_id", "order_created_date"],
}
# Attributes a type 1 upsert overwrites on a natural-key match.
UPDATED_ATTRIBUTES = {
    "d_craftsman": ["craftsman_address", "craftsman_birthday"],
    "d_customer": ["customer_address", "customer_birthday"],
    "d_product": ["product_type"],
    "f_order": ["order_completion_date", "order_status"],
}

STATUSES = ["created", "in progress", "delivery", "done"]

_STATUS_COUNTS = [
    _f("count_order_created", LONG, "Orders with status created", False),
    _f("count_order_in_progress", LONG, "Orders with status in progress", False),
    _f("count_order_delivery", LONG, "Orders with status delivery", False),
    _f("count_order_done", LONG, "Orders with status done", False),
    _f("count_order_not_done", LONG, "Orders with any status other than done", False),
]
_PERIOD = _f("report_period", STRING, "Creation month of the orders, YYYY-MM", False)
_MART_ID = _f("id", LONG, "Mart row surrogate key", False)

CRAFTSMAN_REPORT = struct(
    _nn(CRAFTSMAN_FIELDS)
    + [
        _f("craftsman_money", dec(15, 2), "Seller earnings after the 10% platform fee", False),
        _f("platform_money", LONG, "Platform fee, 10% of sales rounded to a whole unit", False),
        _f("count_order", LONG, "Number of orders", False),
        _f("avg_price_order", dec(10, 2), "Mean order price", False),
        _f("avg_age_customer", dec(3, 1), "Mean buyer age over orders", False),
        _f("median_time_order_completed", dec(10, 1), "Median days to complete an order"),
        _f("top_product_category", STRING, "Most ordered product category", False),
    ]
    + _STATUS_COUNTS
    + [_PERIOD]
)

CUSTOMER_REPORT = struct(
    _nn(CUSTOMER_FIELDS)
    + [
        _f("customer_spending", dec(15, 2), "Buyer spending, fee included", False),
        _f("platform_money", LONG, "Platform fee, 10% of spending rounded to a whole unit", False),
        _f("count_order", LONG, "Number of orders", False),
        _f("avg_price_order", dec(10, 2), "Mean order price", False),
        _f("median_time_order_completed", dec(10, 1), "Median days to complete an order"),
        _f("top_product_category", STRING, "Most ordered product category", False),
        _f("top_craftsman_id", LONG, "Seller the buyer ordered from most", False),
    ]
    + _STATUS_COUNTS
    + [_PERIOD]
)

ORDERS_REPORT = struct(
    [
        _f("total_money", dec(30, 0), "Sales in the month", False),
        _f("total_products", LONG, "Number of orders in the month", False),
        _f("avg_age_craftsman", T.DoubleType(), "Mean seller age over orders", False),
        _f("avg_age_customer", T.DoubleType(), "Mean buyer age over orders", False),
    ]
    + _STATUS_COUNTS
    + [
        _f("avg_days_complete_orders", T.DoubleType(), "Mean days to complete an order"),
        _f("median_days_complete_orders", T.DoubleType(), "Median days to complete an order"),
        _PERIOD,
    ]
)

CRAFTSMAN_MART = struct([_MART_ID] + list(CRAFTSMAN_REPORT.fields))
CUSTOMER_MART = struct([_MART_ID] + list(CUSTOMER_REPORT.fields))
LOAD_LOG = struct(
    [
        _f("id", LONG, "Log row surrogate key", False),
        _f("load_dttm", TS, "Watermark: newest load stamp the refresh has consumed", False),
    ]
)

MARTS: dict[str, T.StructType] = {
    "craftsman_report_datamart": CRAFTSMAN_MART,
    "customer_report_datamart": CUSTOMER_MART,
    "load_dates_craftsman_report_datamart": LOAD_LOG,
    "load_dates_customer_report_datamart": LOAD_LOG,
}

WAREHOUSE_TABLES: dict[str, T.StructType] = {**STAR, **MARTS}
