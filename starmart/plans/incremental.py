"""Incremental refresh of the seller and buyer marts from a load-time watermark.

A mart holds one row per entity (seller or buyer) and creation month, with a
surrogate ``id`` that a group keeps once assigned.  Its load log holds one
watermark per refresh: the newest load stamp the refresh consumed.

One refresh:

1. reads the watermark ``w`` (the log's maximum, or 1900-01-01 when empty);
2. finds the change set: orders whose fact row or any joined dimension row
   was loaded strictly after ``w``.  Each table is filtered on its own stamp,
   a predicate that reaches the Parquet scan and skips row groups by their
   min/max statistics; the changed dimension ids are then matched to facts;
3. splits the changed (entity, month) groups into those already in the mart
   and new ones;
4. recomputes the affected groups from *all* their orders: whole entities
   for the seller mart (so every month of a touched seller shares one age
   date) or only the changed groups, and builds rows for new groups;
5. checks the recomputed rows against the mart's constraints and applies them
   to one snapshot: matched groups keep their id, new groups get ids after the
   current maximum.  The mart is kept by month, and only months with recomputed
   groups are read and written;
6. appends the new watermark to the log: the newest stamp of the change set,
   or the run time when nothing changed.

Lateness is unbounded (any month may be restated), so the state lives in the
mart table rather than in a streaming aggregation with an event-time
watermark.  The mart is written before the log, so a refresh stopped between
the two is repaired by running it again: the rerun starts from the same
watermark and the recomputation is idempotent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.defaults import AS_OF, NEXT_AS_OF, PREVIOUS_WATERMARK, REFRESH_TS
from starmart.functions.scalar import WATERMARK_FLOOR, month_label, ntz
from starmart.operators.merge import assign_surrogate_keys
from starmart.operators.quality import mart_constraints
from starmart.plans import reports
from starmart.session import new_run_dir, stage
from starmart.sources.conform import row_digest
from starmart.sources.store import TableStore, read_star

Star = dict[str, DataFrame]

_STAMP_COLUMN = {
    "f_order": "order_changed",
    "d_craftsman": "craftsman_changed",
    "d_customer": "customer_changed",
    "d_product": "product_changed",
}
_DIM_KEY = {"d_craftsman": "craftsman_id", "d_customer": "customer_id", "d_product": "product_id"}


@dataclass(frozen=True)
class MartSpec:
    """What differs between the seller and the buyer mart."""

    mart: str
    log: str
    entity: str
    dimensions: tuple[str, ...]
    schema: T.StructType
    build: Callable[..., DataFrame]
    whole_entity: bool


CRAFTSMAN_MART = MartSpec(
    mart="craftsman_report_datamart",
    log="load_dates_craftsman_report_datamart",
    entity="craftsman_id",
    dimensions=("d_craftsman", "d_customer", "d_product"),
    schema=schemas.CRAFTSMAN_MART,
    build=reports.craftsman_report,
    whole_entity=True,
)
CUSTOMER_MART = MartSpec(
    mart="customer_report_datamart",
    log="load_dates_customer_report_datamart",
    entity="customer_id",
    dimensions=("d_customer", "d_product"),
    schema=schemas.CUSTOMER_MART,
    build=reports.customer_report,
    whole_entity=False,
)

GROUP = ["report_period"]


def _ts(value: dt.datetime) -> Column:
    return ntz(value)


def star_as_of_load(star: Star, cutoff: dt.datetime) -> Star:
    """The star as it stood at ``cutoff``: rows of each table loaded at or before it."""
    return {t: df.where(F.col("load_dttm") <= _ts(cutoff)) for t, df in star.items()}


# -- watermark ------------------------------------------------------------------------


def read_watermark(log: DataFrame) -> dt.datetime:
    """Newest logged watermark, or 1900-01-01 for an empty log (one scalar)."""
    value = log.agg(F.max("load_dttm")).first()[0]
    return value if value is not None else WATERMARK_FLOOR


def advance_watermark(delta: DataFrame, now: dt.datetime) -> dt.datetime:
    """Newest stamp in the change set, or the run time when it is empty."""
    value = delta.agg(F.max("_max_stamp")).first()[0]
    return value if value is not None else now


# -- change detection ------------------------------------------------------------------


def changed_ids(table: DataFrame, key: str, watermark: dt.datetime) -> DataFrame:
    """Ids of rows loaded strictly after ``watermark``; the stamp filter reaches the scan."""
    return table.where(F.col("load_dttm") > _ts(watermark)).select(key).distinct()


def _touched_facts(star: Star, facts: DataFrame, watermark: dt.datetime, dimensions: tuple[str, ...]) -> DataFrame:
    """``facts`` that were loaded after ``watermark`` or refer to a dimension row that was."""
    # The changed ids of every dimension, staged together as one small table:
    # its real size is then known when planning, so below the broadcast
    # threshold each id set meets the fact without a shuffle.
    changed = stage(
        reduce(
            DataFrame.unionByName,
            [
                changed_ids(star[dim], _DIM_KEY[dim], watermark).select(
                    F.lit(dim).alias("_dim"), F.col(_DIM_KEY[dim]).alias("_id")
                )
                for dim in dimensions
            ],
        ),
        "changed-ids",
    )
    marked = facts
    for dim in dimensions:
        key = _DIM_KEY[dim]
        ids = changed.where(F.col("_dim") == dim).select(F.col("_id").alias(key))
        marked = marked.join(ids.withColumn(f"_hit_{dim}", F.lit(True)), key, "left")
    any_hit = reduce(
        lambda a, b: a | b,
        [F.col("_fact_stamp") > _ts(watermark)] + [F.col(f"_hit_{d}").isNotNull() for d in dimensions],
    )
    return marked.where(any_hit).select(*facts.columns)


def detect_changes(star: Star, watermark: dt.datetime, dimensions: tuple[str, ...]) -> DataFrame:
    """Detail rows changed after ``watermark``: one row per fact with all of ``dimensions``.

    Columns: order_id, the three ids, report_period, one ``*_changed`` flag
    per stamp, ``_fact_stamp`` and ``_max_stamp`` (newest of the stamps).
    Each dimension contributes the ids whose own row changed; facts are kept
    when their own stamp or a joined dimension's id changed.  The changed id
    sets are usually small and then broadcast, so the fact is scanned once
    without a shuffle.  Before the first refresh every order may count as changed, so none is looked up.
    """
    w = _ts(watermark)
    facts = star["f_order"].select(
        "order_id", "product_id", "craftsman_id", "customer_id", "order_created_date",
        F.col("load_dttm").alias("_fact_stamp"),
    )
    first = watermark == WATERMARK_FLOOR
    candidates = facts if first else _touched_facts(star, facts, watermark, dimensions)
    # Keep facts that have every dimension row, and bring their stamps.
    detail = candidates
    for dim in dimensions:
        key = _DIM_KEY[dim]
        detail = detail.join(
            star[dim].select(key, F.col("load_dttm").alias(f"_stamp_{dim}")), key
        )
    stamps = [F.col("_fact_stamp")] + [F.col(f"_stamp_{d}") for d in dimensions]
    flags = [(F.col("_fact_stamp") > w).alias("order_changed")] + [
        (F.col(f"_stamp_{d}") > w).alias(_STAMP_COLUMN[d]) for d in dimensions
    ]
    if first:
        detail = detail.where(reduce(lambda a, b: a | b, [stamp > w for stamp in stamps]))
    return detail.select(
        "order_id",
        "craftsman_id",
        "customer_id",
        "product_id",
        month_label("order_created_date").alias("report_period"),
        *flags,
        "_fact_stamp",
        (F.greatest(*stamps) if len(stamps) > 1 else stamps[0]).alias("_max_stamp"),
    )


def classify_delta(delta: DataFrame, mart_keys: DataFrame, entity: str) -> DataFrame:
    """Changed (entity, month) groups with ``kind`` 'existing' or 'new' and their delta size."""
    groups = delta.groupBy(entity, *GROUP).agg(
        F.count(F.lit(1)).alias("delta_orders"), F.max("_max_stamp").alias("_newest")
    )
    known = mart_keys.select(entity, *GROUP).distinct().withColumn("_known", F.lit(True))
    return groups.join(known, [entity, *GROUP], "left").select(
        entity,
        *GROUP,
        F.when(F.col("_known"), "existing").otherwise("new").alias("kind"),
        "delta_orders",
        "_newest",
    )


def touched_entities(groups: DataFrame, entity: str) -> DataFrame:
    """Entities with a change in a group already in the mart."""
    return groups.where(F.col("kind") == "existing").select(entity).distinct()


def recompute_scope(groups: DataFrame, spec: MartSpec) -> Callable[[DataFrame], DataFrame]:
    """Restriction of report detail rows to what a refresh recomputes.

    Whole touched entities for a mart that recomputes entities, plus every
    changed group (new groups are aggregated over all their orders, not only
    the changed ones).
    """
    changed_groups = groups.select(spec.entity, *GROUP).withColumn("_g", F.lit(True))
    touched = touched_entities(groups, spec.entity).withColumn("_e", F.lit(True))

    def restrict(detail: DataFrame) -> DataFrame:
        marked = detail.join(changed_groups, [spec.entity, *GROUP], "left")
        keep = F.col("_g").isNotNull()
        if spec.whole_entity:
            marked = marked.join(touched, spec.entity, "left")
            keep = keep | F.col("_e").isNotNull()
        return marked.where(keep).drop("_g", "_e")

    return restrict


def affected_orders(star: Star, groups: DataFrame, spec: MartSpec) -> Star:
    """``star`` with only the orders of entities in ``groups``, so that a refresh joins no others."""
    entities = groups.select(spec.entity).distinct()
    return {**star, "f_order": star["f_order"].join(entities, spec.entity, "left_semi")}


# -- applying the recomputed rows ----------------------------------------------------------


class MartRefused(Exception):
    """A refresh would store rows that break the mart's constraints, and published nothing."""


def refuse_broken_rows(rows: DataFrame, spec: MartSpec) -> None:
    broken = mart_constraints(rows, spec.schema, spec.entity).where("broken_rows > 0").collect()
    if broken:
        raise MartRefused(f"{spec.mart}: " + ", ".join(f"{r.broken_rows} rows break {r.rule}" for r in broken))


def _renewed(mart: DataFrame, recomputed: DataFrame, fresh: DataFrame, spec: MartSpec) -> DataFrame:
    """``mart`` with recomputed rows in place of its own; ``fresh`` has the ids of new groups.

    All of them meet in one shuffle, by ranges of months, as the mart's files need it.
    """
    columns, group = spec.schema.fieldNames(), Window.partitionBy(spec.entity, *GROUP)
    new = recomputed.select(*columns[1:], F.lit(True).alias("_new"))
    rows = mart.select(*columns, F.lit(False).alias("_new")).unionByName(new, allowMissingColumns=True)
    rows = rows.unionByName(fresh.select("id", spec.entity, *GROUP), allowMissingColumns=True).repartitionByRange(*GROUP, spec.entity)
    rows = rows.select("*", F.max("id").over(group).alias("_id"), F.max("_new").over(group).alias("_renewed"))
    rows = rows.where(F.col("_new") == F.col("_renewed"))
    return rows.withColumn("id", F.when(F.col("_new"), F.col("_id")).otherwise(F.col("id"))).select(*columns)


def apply_mart_delta(mart: DataFrame, recomputed: DataFrame, spec: MartSpec, last_id: int | None = None) -> DataFrame:
    """Upsert recomputed rows into the mart snapshot; existing groups keep their id.

    New groups get ids after ``last_id``, by default the highest in ``mart``.  The result comes out
    partitioned by ranges of months, ready to be written.
    """
    key = [spec.entity, *GROUP]
    start = (mart.agg(F.max("id")).first()[0] or 0) if last_id is None else last_id
    fresh = assign_surrogate_keys(recomputed.select(*key).join(mart.select(*key), key, "left_anti"), key, int(start), "id")
    return _renewed(mart, recomputed, fresh, spec)


def store_mart(store: TableStore, spec: MartSpec, recomputed: DataFrame, loaded: dt.datetime | None = None) -> int:
    """Apply recomputed rows to the stored mart and publish it; other months keep their files.

    ``loaded`` is the newest load stamp behind the rows, by which readers can find the changed months.
    """
    parts = store.months(spec.mart)
    month = F.col("report_period")
    if not store.exists(spec.mart):
        ids = assign_surrogate_keys(recomputed.select(spec.entity, *GROUP), [spec.entity, *GROUP], 0, "id")
        first = _renewed(store.read_or_empty(spec.mart, spec.schema), recomputed, ids, spec)
        return store.write_months(spec.mart, first, month, "id", sort_by=[spec.entity], loaded=loaded, gathered=True)
    if parts is None:
        mart = store.read_or_empty(spec.mart, spec.schema)
        return store.write_months(spec.mart, apply_mart_delta(mart, recomputed, spec), month, "id", sort_by=[spec.entity], loaded=loaded, gathered=True)
    months = [r[0] for r in recomputed.select(month).distinct().collect()]
    if not months:
        return store.current_version(spec.mart)
    last_id = max((part["highest"] for part in parts.values()), default=0)
    updated = apply_mart_delta(store.read(spec.mart, spec.schema, months=months), recomputed, spec, last_id)
    base = store.current_version(spec.mart)
    return store.write_months(spec.mart, updated, month, "id", base, months, sort_by=[spec.entity], loaded=loaded, gathered=True)


# -- one refresh ---------------------------------------------------------------------------


@dataclass
class RefreshResult:
    watermark_in: dt.datetime
    watermark_out: dt.datetime
    changed_orders: int
    mart_version: int


def refresh_mart(
    store: TableStore,
    star: Star,
    spec: MartSpec,
    now: dt.datetime,
    as_of: dt.date = AS_OF,
    on_step: Callable[[str], None] | None = None,
) -> RefreshResult:
    """Bring the mart in ``store`` up to date with ``star``; see the module text."""
    spark = store.spark
    has_mart = store.exists(spec.mart)
    mart = store.read_or_empty(spec.mart, spec.schema)
    w, last_id = WATERMARK_FLOOR, 0
    if store.exists(spec.log):
        log = store.read(spec.log, schemas.LOAD_LOG)
        latest = log.agg(F.max("load_dttm").alias("w"), F.max("id").alias("i")).first()
        w, last_id = latest["w"] or WATERMARK_FLOOR, latest["i"] or 0
    else:
        log = spark.createDataFrame([], schemas.LOAD_LOG)

    delta = detect_changes(star, w, spec.dimensions)
    if has_mart:
        groups = stage(classify_delta(delta, mart, spec.entity), "groups")
        summary = groups.agg(F.sum("delta_orders").alias("n"), F.max("_newest").alias("newest")).first()
        recomputed = stage(spec.build(affected_orders(star, groups, spec), as_of, restrict=recompute_scope(groups, spec)), "recomputed")
    else:
        # First build: every group is new, so the whole report is computed at once.
        summary = delta.agg(F.count(F.lit(1)).alias("n"), F.max("_max_stamp").alias("newest")).first()
        recomputed = stage(spec.build(star, as_of), "recomputed")
    changed = summary["n"] or 0
    # Rows outside the recomputed ones are stored already and stay as they are.
    refuse_broken_rows(recomputed, spec)
    version = store_mart(store, spec, recomputed, summary["newest"])
    if on_step:
        on_step("mart")

    w_out = summary["newest"] if summary["newest"] is not None else now
    _append_log(store, spec, log, last_id, w_out)
    if on_step:
        on_step("log")
    return RefreshResult(w, w_out, changed, version)


def full_refresh(
    store: TableStore,
    star: Star,
    spec: MartSpec,
    now: dt.datetime,
    as_of: dt.date = AS_OF,
    on_step: Callable[[str], None] | None = None,
) -> int:
    """Recompute every group of a stored mart at ``as_of`` and replace it at once.

    An incremental refresh leaves untouched groups as they were, with the buyers' ages of their time;
    this one makes all of them current.  Groups keep their ids, new ones get ids after the highest, and
    groups without orders disappear.  The log then says that the mart has seen every load so far.
    """
    rebuilt = stage(spec.build(star, as_of), "rebuilt")
    refuse_broken_rows(rebuilt, spec)
    key = [spec.entity, *GROUP]
    # Stored groups that the star no longer has find no partner and drop out.
    mart = store.read_or_empty(spec.mart, spec.schema)
    kept = apply_mart_delta(mart.join(rebuilt.select(*key), key, "left_semi"), rebuilt, spec, _highest_id(store, mart, spec))
    version = store.write_months(spec.mart, kept, F.col("report_period"), "id", sort_by=[spec.entity], gathered=True)
    if on_step:
        on_step("mart")
    loaded = [star[t].agg(F.max("load_dttm")).first()[0] for t in ("f_order", *spec.dimensions)]
    log = store.read_or_empty(spec.log, schemas.LOAD_LOG)
    _append_log(store, spec, log, log.agg(F.max("id")).first()[0] or 0, max((t for t in loaded if t), default=now))
    if on_step:
        on_step("log")
    return version


def _highest_id(store: TableStore, mart: DataFrame, spec: MartSpec) -> int:
    parts = store.months(spec.mart)
    if parts is None:
        return mart.agg(F.max("id")).first()[0] or 0
    return max((part["highest"] for part in parts.values()), default=0)


def _append_log(store: TableStore, spec: MartSpec, log: DataFrame, last_id: int, watermark: dt.datetime) -> None:
    row = store.spark.createDataFrame([(last_id + 1, watermark)], schemas.LOAD_LOG)
    store.write(spec.log, log.unionByName(row).coalesce(1))


def rewrite_months(store: TableStore, star: Star, spec: MartSpec, arrived: DataFrame, as_of: dt.date = AS_OF) -> list[str]:
    """Replace each month that ``arrived`` orders belong to by its report over all of its orders.

    Returns the replaced months.  Every other month keeps its rows and its files.  All months
    switch at once, and a stop before that leaves the old mart in place, so it can run again.
    """
    month = month_label("order_created_date")
    counted = arrived
    for table in spec.dimensions:  # the report counts only orders that have all of their dimension rows
        counted = counted.join(star[table].select(_DIM_KEY[table]), _DIM_KEY[table], "left_semi")
    months = sorted(r[0] for r in counted.select(month).distinct().collect())
    if not months:
        return []
    orders = star["f_order"].where(month.isin(months))
    rebuilt = stage(spec.build({**star, "f_order": orders}, as_of), "months")
    refuse_broken_rows(rebuilt, spec)
    base, stored = store.current_version(spec.mart), store.read(spec.mart, spec.schema, months=months)
    key = [spec.entity, *GROUP]
    updated = apply_mart_delta(stored.join(rebuilt.select(*key), key, "left_semi"), rebuilt, spec, _highest_id(store, stored, spec))
    store.write_months(spec.mart, updated, F.col("report_period"), "id", base, months, sort_by=[spec.entity], gathered=True)
    return months


# -- jobs ------------------------------------------------------------------------------------


def mart_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, label))


def two_run_refresh(
    spark: SparkSession,
    folder: str,
    spec: MartSpec,
    watermark: dt.datetime = PREVIOUS_WATERMARK,
    now: dt.datetime = REFRESH_TS,
    on_second_step: Callable[[str], None] | None = None,
) -> TableStore:
    """Refresh once over the star as loaded at ``watermark``, then over the full star."""
    star = read_star(spark, folder)
    store = mart_store(spark, spec.mart)
    refresh_mart(store, star_as_of_load(star, watermark), spec, watermark)
    refresh_mart(store, star, spec, now, on_step=on_second_step)
    return store


def run_refresh_craftsman_mart(spark: SparkSession, folder: str) -> DataFrame:
    return two_run_refresh(spark, folder, CRAFTSMAN_MART).read(CRAFTSMAN_MART.mart)


def run_refresh_customer_mart(spark: SparkSession, folder: str) -> DataFrame:
    return two_run_refresh(spark, folder, CUSTOMER_MART).read(CUSTOMER_MART.mart)


def run_apply_mart_delta(spark: SparkSession, folder: str) -> DataFrame:
    """The seller mart after applying the second refresh's recomputed rows, with each row's fate."""
    star = read_star(spark, folder)
    store = mart_store(spark, "apply-delta")
    refresh_mart(store, star_as_of_load(star, PREVIOUS_WATERMARK), CRAFTSMAN_MART, PREVIOUS_WATERMARK)
    before = store.read(CRAFTSMAN_MART.mart)
    refresh_mart(store, star, CRAFTSMAN_MART, REFRESH_TS)
    after = store.read(CRAFTSMAN_MART.mart)
    old = before.select("id", F.struct(*[c for c in before.columns if c != "id"]).alias("_old"))
    return after.join(old, "id", "left").select(
        *after.columns,
        F.when(F.col("_old").isNull(), "inserted")
        .when(F.col("_old").eqNullSafe(F.struct(*[c for c in after.columns if c != "id"])), "unchanged")
        .otherwise("updated")
        .alias("action"),
    )


def run_detect_changed_orders(spark: SparkSession, folder: str, watermark: dt.datetime = PREVIOUS_WATERMARK) -> DataFrame:
    star = read_star(spark, folder)
    return detect_changes(star, watermark, CRAFTSMAN_MART.dimensions).select(
        "order_id", "craftsman_id", "customer_id", "report_period",
        "order_changed", "craftsman_changed", "customer_changed", "product_changed",
    )


def _groups_at(star: Star, watermark: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(delta after ``watermark``, seller-month groups of the star as loaded at ``watermark``)."""
    delta = detect_changes(star, watermark, CRAFTSMAN_MART.dimensions)
    before = star_as_of_load(star, watermark)
    existing = reports.craftsman_detail(before).join(
        before["d_craftsman"].select("craftsman_id"), "craftsman_id"
    ).select("craftsman_id", "report_period").distinct()
    return delta, existing


def run_changed_mart_groups(spark: SparkSession, folder: str, watermark: dt.datetime = PREVIOUS_WATERMARK) -> DataFrame:
    delta, existing = _groups_at(read_star(spark, folder), watermark)
    return classify_delta(delta, existing, "craftsman_id").drop("_newest")


def run_touched_craftsmen(spark: SparkSession, folder: str, watermark: dt.datetime = PREVIOUS_WATERMARK) -> DataFrame:
    star = read_star(spark, folder)
    delta, existing = _groups_at(star, watermark)
    touched = touched_entities(classify_delta(delta, existing, "craftsman_id"), "craftsman_id")
    history = (
        reports.craftsman_detail(star)
        .join(star["d_craftsman"].select("craftsman_id"), "craftsman_id")
        .join(touched, "craftsman_id", "left_semi")
    )
    per_month = history.groupBy("craftsman_id", "report_period").agg(F.count(F.lit(1)).alias("n"))
    return per_month.groupBy("craftsman_id").agg(
        F.count(F.lit(1)).alias("months"), F.sum("n").alias("orders")
    )


def run_advance_watermark(
    spark: SparkSession,
    folder: str,
    watermarks: tuple[dt.datetime, ...] = (PREVIOUS_WATERMARK, dt.datetime(2030, 1, 1)),
    now: dt.datetime = REFRESH_TS,
) -> DataFrame:
    """Next watermark to log for each given previous watermark, with the change-set size."""
    star = read_star(spark, folder)
    parts = []
    for w in watermarks:
        delta = detect_changes(star, w, CRAFTSMAN_MART.dimensions)
        parts.append(
            delta.agg(F.max("_max_stamp").alias("_m"), F.count(F.lit(1)).alias("changed_orders")).select(
                _ts(w).alias("watermark_in"),
                F.coalesce(F.col("_m"), _ts(now)).alias("watermark_out"),
                "changed_orders",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def run_restated_months(spark: SparkSession, folder: str, watermark: dt.datetime = PREVIOUS_WATERMARK) -> DataFrame:
    """Months before the watermark's month that the change set restates."""
    star = read_star(spark, folder)
    delta = detect_changes(star, watermark, CRAFTSMAN_MART.dimensions)
    current = watermark.strftime("%Y-%m")
    return (
        delta.where(F.col("report_period") < F.lit(current))
        .groupBy("report_period")
        .agg(
            F.count(F.lit(1)).alias("delta_orders"),
            F.count_distinct("craftsman_id").alias("craftsmen"),
            F.count_if(F.col("_fact_stamp") > _ts(watermark)).alias("new_orders"),
        )
    )


def monthly_cutoffs(year: int = 2023) -> list[dt.datetime]:
    """First instant of each month of ``year`` and of the next year's January."""
    return [dt.datetime(year, m, 1) for m in range(1, 13)] + [dt.datetime(year + 1, 1, 1)]


def replay_refreshes(spark: SparkSession, star: Star, spec: MartSpec) -> TableStore:
    """Refresh a new mart at each monthly cut-off, from the star as loaded by then."""
    store = mart_store(spark, "replay")
    for cutoff in monthly_cutoffs():
        refresh_mart(store, star_as_of_load(star, cutoff), spec, cutoff)
    return store


def run_refresh_monthly_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay a year of refreshes at monthly cut-offs; returns the final seller mart."""
    return replay_refreshes(spark, read_star(spark, folder), CRAFTSMAN_MART).read(CRAFTSMAN_MART.mart)


class _Stopped(Exception):
    pass


def run_refresh_restart_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the second refresh after its mart write, before its log row, then rerun it."""
    star = read_star(spark, folder)
    store = mart_store(spark, "refresh-restart")
    refresh_mart(store, star_as_of_load(star, PREVIOUS_WATERMARK), CRAFTSMAN_MART, PREVIOUS_WATERMARK)

    def stop(step: str) -> None:
        if step == "mart":
            raise _Stopped(step)

    try:
        refresh_mart(store, star, CRAFTSMAN_MART, REFRESH_TS, on_step=stop)
    except _Stopped:
        pass
    refresh_mart(store, star, CRAFTSMAN_MART, REFRESH_TS)
    return store.read(CRAFTSMAN_MART.mart)


def run_full_refresh_craftsman_mart(spark: SparkSession, folder: str, as_of: dt.date = NEXT_AS_OF) -> DataFrame:
    """Refresh the seller mart twice, then rebuild it in full at a later reporting date."""
    store = two_run_refresh(spark, folder, CRAFTSMAN_MART)
    full_refresh(store, read_star(spark, folder), CRAFTSMAN_MART, REFRESH_TS, as_of)
    return store.read(CRAFTSMAN_MART.mart)


def run_mart_partition_rewrite(spark: SparkSession, folder: str, watermark: dt.datetime = PREVIOUS_WATERMARK) -> DataFrame:
    """Store the seller mart over the orders loaded by ``watermark``, then replace the months of later ones."""
    star, spec = read_star(spark, folder), CRAFTSMAN_MART
    early = star["f_order"].where(F.col("load_dttm") <= _ts(watermark))
    store = mart_store(spark, "month-rewrite")
    store_mart(store, spec, stage(spec.build({**star, "f_order": early}, AS_OF), "first-mart"))
    months = rewrite_months(store, star, spec, star["f_order"].where(F.col("load_dttm") > _ts(watermark)))
    return store.read(spec.mart).withColumn("replaced", F.col("report_period").isin(months))


def run_refresh_customer_monthly_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay a year of buyer-mart refreshes at monthly cut-offs; returns the final mart."""
    return replay_refreshes(spark, read_star(spark, folder), CUSTOMER_MART).read(CUSTOMER_MART.mart)


def run_check_mart_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the seller and the buyer mart that break each of their constraints."""
    star, parts = read_star(spark, folder), []
    for name, spec in (("seller", CRAFTSMAN_MART), ("buyer", CUSTOMER_MART)):
        mart = stage(assign_surrogate_keys(spec.build(star), [spec.entity, *GROUP], 0, "id"), name)
        found = mart_constraints(mart, spec.schema, spec.entity)
        parts.append(found.select(F.lit(name).alias("mart"), "rule", "rows", "broken_rows"))
    return reduce(DataFrame.unionByName, parts)


# -- reconciliation ---------------------------------------------------------------------------


def mart_reconciliation(mart: DataFrame, star: Star, spec: MartSpec, as_of: dt.date = AS_OF) -> DataFrame:
    """Compare a stored mart with a full rebuild from the star, group by group.

    One row: stored and rebuilt row counts, groups equal in every value,
    groups that differ, groups missing from the mart and groups the rebuild no
    longer has.  An incrementally maintained mart that has not drifted has
    zero differing, missing and extra groups.  One full outer join on the
    group key; digests of the values are compared, nulls included.
    """
    key = [spec.entity, *GROUP]
    values = [c for c in spec.schema.fieldNames() if c not in ("id", *key)]
    stored = mart.select(*key, row_digest(values).alias("_s"))
    rebuilt = spec.build(star, as_of).select(*key, row_digest(values).alias("_r"))
    both = F.col("_s").isNotNull() & F.col("_r").isNotNull()
    same = F.col("_s") == F.col("_r")
    return stored.join(rebuilt, key, "full_outer").agg(
        F.count("_s").alias("stored_rows"),
        F.count("_r").alias("rebuilt_rows"),
        F.count_if(both & same).alias("matching"),
        F.count_if(both & ~same).alias("differing"),
        F.count_if(F.col("_s").isNull()).alias("missing"),
        F.count_if(F.col("_r").isNull()).alias("extra"),
    ).select(F.lit(spec.mart).alias("mart"), "*")


def run_mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh both marts twice (as loaded at the previous watermark, then in full) and reconcile them."""
    star = read_star(spark, folder)
    parts = []
    for spec in (CRAFTSMAN_MART, CUSTOMER_MART):
        store = two_run_refresh(spark, folder, spec)
        parts.append(mart_reconciliation(store.read(spec.mart), star, spec))
    return reduce(DataFrame.unionByName, parts)
