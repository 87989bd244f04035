"""Data-quality rules, each returning its violations as a DataFrame.

Parquet enforces no constraint, so every warehouse rule (required values,
unique ids, positive prices, the status list, date order, references) is a
query whose result is empty when the data is sound.  Loaders run them before
writing and refuse or set aside what breaks them.  Every check is one scan
with a grouped or single-row aggregate, or an anti/semi join; nothing is
collected except the final violation rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.functions.scalar import ntz
from starmart.session import stage

STATUSES = schemas.STATUSES


# -- row rules -------------------------------------------------------------------


def bad_status(status: Column) -> Column:
    """True for a non-null status outside the four allowed values (exact match)."""
    return status.isNotNull() & ~status.isin(*STATUSES)


def bad_price(price: Column) -> Column:
    return price <= 0


def bad_dates(created: Column, completed: Column) -> Column:
    """Completion before creation; a null on either side passes."""
    return completed < created


def _reason_array(conds: list[tuple[Column, str]]) -> Column:
    return F.filter(
        F.array(*[F.when(c, F.lit(label)) for c, label in conds]), lambda x: x.isNotNull()
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# -- checks over the star ------------------------------------------------------


def check_not_null(star: dict[str, DataFrame]) -> DataFrame:
    """Null counts of required star columns; every column except the completion date."""
    parts = []
    for table, schema in schemas.STAR.items():
        cols = [c for c in schema.fieldNames() if c != "order_completion_date"]
        counts = star[table].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        parts.append(
            counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
                            for c in cols
                        ]
                    )
                ).alias("x")
            ).select(F.lit(table).alias("table_name"), "x.column_name", "x.null_rows")
        )
    return _union(parts).where(F.col("null_rows") > 0)


def check_primary_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Surrogate ids held by two or more rows, and null ids, per star table."""
    parts = []
    for table, key in schemas.STAR_ID.items():
        counts = star[table].groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            counts.where(F.col("id").isNull() | (F.col("rows") > 1)).select(
                F.lit(table).alias("table_name"), "id", "rows"
            )
        )
    return _union(parts)


def duplicate_natural_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Natural keys held by more than one row, with the ids holding them.

    Keys are counted first (a partial aggregate), and ids are collected only
    for the few keys held twice, so no list is built for the billions of keys
    held once.
    """
    parts = []
    for table, keys in schemas.NATURAL_KEYS.items():
        id_col = schemas.STAR_ID[table]
        df = star[table]
        repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
        # Null-safe key match, so the semi-join agrees with the grouping above.
        rep = repeated.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
        match = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
        grouped = (
            df.join(rep, match, "left_semi")
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list(id_col)).alias("row_ids"), F.count(F.lit(1)).alias("rows"))
        )
        parts.append(grouped.select(F.lit(table).alias("table_name"), "row_ids", "rows"))
    return _union(parts)


def check_unique_grain(df: DataFrame, cols: list[str]) -> DataFrame:
    """Groups of ``cols`` held by more than one row (a mart has one row per entity and month)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def mart_constraints(mart: DataFrame, schema: T.StructType, entity: str) -> DataFrame:
    """How many rows of a mart break each of its rules: unique id and group, and a value in every required column.

    A value too large for its column's type has become null when the row was built, so it counts as missing.
    """
    rules = [f for f in schema.fields if f.name not in ("id", entity, "report_period")]
    values = mart.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(f.name).isNull() & F.lit(not f.nullable)).alias(f.name) for f in rules],
    )
    broken = values.select(
        "rows", F.explode(F.array(*[F.struct(F.lit(f.name).alias("rule"), F.col(f.name).alias("broken_rows")) for f in rules])).alias("x")
    ).select("x.rule", "rows", "x.broken_rows")
    keys = [
        # An id column that is not assigned yet has no rule to break.
        mart.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when((F.col("n") > 1) | F.col(columns[0]).isNull(), F.col("n"))), F.lit(0)).alias("broken_rows"),
        ).select(F.lit(rule).alias("rule"), "rows", "broken_rows")
        for rule, columns in (("id", ["id"]), ("group", [entity, "report_period"]))
        if set(columns) <= set(mart.columns)
    ]
    return _union([broken, *keys])


def check_merge_cardinality(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Source keys that come with two or more rows and match a target row.

    Merging them would give one target row two updates; such keys are
    reported instead.  The source is grouped first (small), then semi-joined
    to the target's keys.
    """
    repeated = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("source_rows")).where(
        F.col("source_rows") > 1
    )
    return repeated.join(target.select(*keys), keys, "left_semi")


def check_price_positive(d_product: DataFrame) -> DataFrame:
    return d_product.where(bad_price(F.col("product_price"))).select("product_id", "product_price")


def check_status_domain(f_order: DataFrame) -> DataFrame:
    return f_order.where(bad_status(F.col("order_status"))).select("order_id", "order_status")


def check_date_order(f_order: DataFrame) -> DataFrame:
    return f_order.where(
        bad_dates(F.col("order_created_date"), F.col("order_completion_date"))
    ).select("order_id", "order_created_date", "order_completion_date")


_REFS = [
    ("craftsman", "craftsman_id", "d_craftsman"),
    ("customer", "customer_id", "d_customer"),
    ("product", "product_id", "d_product"),
]


def check_foreign_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Fact references with no dimension row of that id (anti-joins)."""
    facts = star["f_order"]
    parts = []
    for label, key, dim in _REFS:
        ids = star[dim].select(key)
        parts.append(
            facts.join(ids, key, "left_anti").select(
                "order_id", F.lit(label).alias("missing"), F.col(key).alias("missing_id")
            )
        )
    return _union(parts)


def _fact_refs(star: dict[str, DataFrame], key: str) -> DataFrame:
    """Number of facts per referenced id: a grouped count, combined map-side."""
    return star["f_order"].groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("facts"))


def check_delete_restrict(star: dict[str, DataFrame], before: dt.datetime) -> DataFrame:
    """Dimension rows requested for purge (loaded before ``before``) that facts still use."""
    parts = []
    for _label, key, dim in _REFS:
        requested = star[dim].where(F.col("load_dttm") < ntz(before)).select(F.col(key).alias("id"))
        parts.append(
            requested.join(_fact_refs(star, key), "id").select(
                F.lit(dim).alias("table_name"), "id", "facts"
            )
        )
    return _union(parts)


def unreferenced_dimension_rows(star: dict[str, DataFrame]) -> DataFrame:
    """Dimension rows no fact refers to: the only rows a purge may delete."""
    parts = []
    for _label, key, dim in _REFS:
        # Distinct ids, so that a busy seller is one row on the side that Spark cannot split.
        used = star["f_order"].select(key).distinct()
        parts.append(
            star[dim].join(used, key, "left_anti").select(
                F.lit(dim).alias("table_name"), F.col(key).alias("id"), "load_dttm"
            )
        )
    return _union(parts)


def completion_status_mismatch(f_order: DataFrame) -> DataFrame:
    status = F.col("order_status")
    done = F.coalesce(status == "done", F.lit(False))
    completed = F.col("order_completion_date").isNotNull()
    kind = F.when(done & ~completed, "done_without_date").when(completed & ~done, "date_without_done")
    return f_order.select(
        "order_id", "order_status", "order_completion_date", kind.alias("kind")
    ).where(F.col("kind").isNotNull())


def star_violations(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every rule a loaded star must satisfy; all results are empty when it is sound."""
    return {
        "not_null": check_not_null(star),
        "primary_keys": check_primary_keys(star),
        "price_positive": check_price_positive(star["d_product"]),
        "status_domain": check_status_domain(star["f_order"]),
        "date_order": check_date_order(star["f_order"]),
        "foreign_keys": check_foreign_keys(star),
    }


# -- source profile ----------------------------------------------------------------


def source_quality_report(sources: dict[str, DataFrame]) -> DataFrame:
    """Per raw source table: nulls per column, repeated rows, bad statuses, prices and dates."""
    parts = []
    for table, df in sources.items():
        cols = df.columns
        checks: list[tuple[str, Column]] = [
            (f"null:{c}", F.count_if(F.col(c).isNull()))
            for c in cols
            if c != "order_completion_date"
        ]
        if "order_status" in cols:
            checks.append(("status", F.count_if(bad_status(F.col("order_status")))))
        if "product_price" in cols:
            checks.append(("price", F.count_if(bad_price(F.col("product_price")))))
        if "order_completion_date" in cols:
            checks.append(
                (
                    "dates",
                    F.count_if(bad_dates(F.col("order_created_date"), F.col("order_completion_date"))),
                )
            )
        counts = df.agg(*[expr.alias(f"c{i}") for i, (_, expr) in enumerate(checks)])
        parts.append(
            counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(name).alias("check"), F.col(f"c{i}").alias("rows"))
                            for i, (name, _) in enumerate(checks)
                        ]
                    )
                ).alias("x")
            ).select(F.lit(table).alias("source_table"), "x.check", "x.rows")
        )
        # Repeats: rows beyond the first of each group of identical rows.
        repeats = (
            df.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("rows"))
            .select(F.lit(table).alias("source_table"), F.lit("repeat").alias("check"), "rows")
        )
        parts.append(repeats)
    return _union(parts).where(F.col("rows") > 0)


# -- batch validation ------------------------------------------------------------------

REQUIRED_BATCH_COLUMNS = [c for c in schemas.WIDE_COLUMNS if c != "order_completion_date"]

SELLER_KEY = ["craftsman_name", "craftsman_email"]
SELLER_ATTRS = ["craftsman_address", "craftsman_birthday"]
BUYER_KEY = ["customer_name", "customer_email"]
BUYER_ATTRS = ["customer_address", "customer_birthday"]
PRODUCT_KEY = ["product_name", "product_description", "product_price"]
PRODUCT_ATTRS = ["product_type"]
ORDER_KEY = SELLER_KEY + BUYER_KEY + PRODUCT_KEY + ["order_created_date"]
ORDER_ATTRS = ["order_completion_date", "order_status"]

CONFLICT_RULES = [
    (SELLER_KEY, SELLER_ATTRS),
    (BUYER_KEY, BUYER_ATTRS),
    (PRODUCT_KEY, PRODUCT_ATTRS),
    (ORDER_KEY, ORDER_ATTRS),
]


def row_reasons(batch: DataFrame) -> DataFrame:
    """Adds ``_reasons``: the row rules each batch row breaks (empty array if none)."""
    conds = [(F.col(c).isNull(), f"null:{c}") for c in REQUIRED_BATCH_COLUMNS]
    conds += [
        (bad_status(F.col("order_status")), "status"),
        (bad_price(F.col("product_price")), "price"),
        (bad_dates(F.col("order_created_date"), F.col("order_completion_date")), "dates"),
    ]
    return batch.withColumn("_reasons", _reason_array(conds))


def conflicting_keys(clean: DataFrame, key: list[str], attrs: list[str]) -> DataFrame:
    """Natural keys sent with two or more distinct attribute sets.

    Two grouped aggregates (distinct key and attributes, then a count per key)
    keep a hot key's work in partial aggregation instead of one task.
    """
    return (
        clean.select(*key, *attrs)
        .distinct()
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )


def _without_repeats(rows: DataFrame) -> DataFrame:
    """One row per distinct row of a stored table.

    Only rows whose hash occurs more than once are compared in full; all others stay where they are.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*rows.columns))
    repeated = stage(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash"), "repeated")
    once = hashed.join(repeated, "_hash", "left_anti")
    return once.unionByName(hashed.join(repeated, "_hash", "left_semi").distinct()).drop("_hash")


def _key_hash(rule: int) -> Column:
    return F.xxhash64(F.lit(rule), *CONFLICT_RULES[rule][0])


def _batch_conflicts(clean: DataFrame) -> DataFrame:
    """The keys in conflict of every rule, numbered by ``_rule``; columns outside a rule's key are null.

    A first pass over hashes finds the few keys that may be in conflict, and only their rows are
    compared in full.
    """
    versions = [
        F.struct(_key_hash(i).alias("key"), F.xxhash64(*attrs, *[F.col(a).isNull() for a in attrs]).alias("version"))
        for i, (_, attrs) in enumerate(CONFLICT_RULES)
    ]
    suspects = (
        clean.select(F.inline(F.array(*versions))).groupBy("key")
        .agg(F.min("version").alias("least"), F.max("version").alias("most")).where("least < most")
    )
    suspects = stage(suspects.select(F.col("key").alias("_key")), "suspects")
    parts = []
    for i, (key, attrs) in enumerate(CONFLICT_RULES):
        some = clean.withColumn("_key", _key_hash(i)).join(suspects, "_key", "left_semi")
        parts.append(conflicting_keys(some, key, attrs).select(F.lit(i).alias("_rule"), *key))
    return stage(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts), "conflicts")


def classify_batch(batch: DataFrame) -> DataFrame:
    """Distinct batch rows with every reason they break, the key conflict included.

    ``conflict`` is judged among rows free of other reasons only: a row is
    conflicting when its seller, buyer, product or order key appears with two
    or more attribute sets among those rows.
    """
    # Staging computes the batch once and cuts the row-rule expressions out of
    # the plan, so the conflict joins below see a plain array column.  Repeats and
    # conflicts are rare, so they are stored first: small tables are broadcast, and
    # the wide batch rows are not shuffled.
    flagged = stage(row_reasons(batch), "batch")
    conflicts = _batch_conflicts(flagged.where(F.size("_reasons") == 0))
    marked = _without_repeats(flagged)
    for i, (key, _) in enumerate(CONFLICT_RULES):
        bad = conflicts.where(F.col("_rule") == i).select(*key, F.lit(True).alias(f"_k{i}"))
        marked = marked.join(bad, key, "left")
    in_conflict = reduce(
        lambda a, b: a | b,
        [F.coalesce(F.col(f"_k{i}"), F.lit(False)) for i in range(len(CONFLICT_RULES))],
    )
    reasons = F.when(
        (F.size("_reasons") == 0) & in_conflict, F.array(F.lit("conflict"))
    ).otherwise(F.col("_reasons"))
    return marked.select(*batch.columns, reasons.alias("_reasons"))


QUARANTINE_KEY = ["order_id", "craftsman_id", "product_id", "customer_id", "order_created_date"]


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """One row per order key and broken rule, counting the distinct batch rows behind it."""
    return (
        classified.where(F.size("_reasons") > 0)
        .select(*QUARANTINE_KEY, F.explode("_reasons").alias("reason"))
        .groupBy(*QUARANTINE_KEY, "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def reason_totals(classified: DataFrame) -> DataFrame:
    """Distinct batch rows per broken rule; a row with two reasons counts under both."""
    return (
        classified.select(F.explode("_reasons").alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Batch rows that break no rule: the rows a load merges."""
    return classified.where(F.size("_reasons") == 0).drop("_reasons")
