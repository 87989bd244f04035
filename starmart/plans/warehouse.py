"""The nightly warehouse load.

Steps, in order:

1. Conform the four source systems and stage the distinct batch rows once,
   each with the rules it breaks (``operators.quality.classify_batch``); the
   quarantine side table lists the rows set aside.
2. Upsert ``d_craftsman``, ``d_product`` and ``d_customer`` from the
   accepted rows (type 1, by natural key, new rows get new ids).
3. Swap the batch's natural keys for warehouse ids.
4. Upsert ``f_order`` on (product, seller, buyer, creation date).

``f_order`` is kept by month of creation.  An order's month is part of its key,
so a load reads and writes only the months that its batch touches; the first
load of tables kept in another way rewrites all of them once.

Every table write creates a new version in a :class:`TableStore`, and the four
star tables are published together once all are written: readers see the star
before the load or after it.  A journal per load (keyed by the load time)
records the table versions the load started from and each step it finished.  A
rerun with the same load time resumes after the last finished step and
recomputes the rest from the recorded starting versions; since ids are ranks in
natural-key order after the recorded maximum, a recomputed step writes the same
rows again.  So a load stopped at any point and started again ends as one
uninterrupted load.  If the star has changed in between, the load starts over
on it, since nothing of the stopped one was published.  ``finish_stopped_load``
goes on without the sources, from the batch that was staged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.defaults import LOAD_TS, NEXT_LOAD_TS
from starmart.functions.scalar import month_label, ntz
from starmart.operators import quality
from starmart.operators.merge import keep_earlier_marks, max_id, merge_upsert, touched_rows
from starmart.session import new_run_dir, stage
from starmart.sources import conform
from starmart.sources.store import TableStore, read_next_sources, read_sources, table_path

DIMENSIONS = ["d_craftsman", "d_product", "d_customer"]
STAR_TABLES = DIMENSIONS + ["f_order"]

BATCH_TABLE = "load_batch"
QUARANTINE_TABLE = "quarantine"
RESTATED_TABLE = "restated_months"
#: Logs of the watermarks up to which the marts have seen the star.
MART_LOGS = ["load_dates_craftsman_report_datamart", "load_dates_customer_report_datamart"]

FACT_OUTPUT = [
    "craftsman_name",
    "craftsman_email",
    "customer_name",
    "customer_email",
    "product_name",
    "product_description",
    "product_price",
    "order_created_date",
    "order_completion_date",
    "order_status",
    "load_dttm",
    "is_new",
]


class LoadRejected(Exception):
    """A strict load found rule-breaking batch rows and wrote nothing."""

    def __init__(self, reasons: DataFrame):
        super().__init__("the batch breaks warehouse rules; nothing was written")
        self.reasons = reasons


class LoadRefused(Exception):
    """A load would lose data, and wrote nothing.

    ``reason`` is ``stale_stamp`` (a mart's watermark has reached the load time, so the marts would
    never see the rows), ``stamp_used`` (another batch was loaded under the same time), ``unfinished``
    (an earlier load stopped midway and has to be finished first) or ``broken_star`` (the tables that a
    warehouse starts from lack required values or repeat ids).
    """

    def __init__(self, reason: str, detail: str):
        super().__init__(detail)
        self.reason = reason


# -- pure steps -------------------------------------------------------------------


def batch_source_rows(accepted: DataFrame, table: str) -> DataFrame:
    """Distinct natural key and attributes of one dimension in the accepted batch."""
    keys = schemas.NATURAL_KEYS[table]
    attrs = schemas.UPDATED_ATTRIBUTES[table]
    return accepted.select(*keys, *attrs).distinct()


def upsert_dimension(
    dim: DataFrame, accepted: DataFrame, table: str, load_ts: dt.datetime, id_start: int,
    stamp: str = "touched",
) -> DataFrame:
    """Type 1 upsert of one dimension from the accepted batch rows, with ``is_new``."""
    return merge_upsert(
        target=dim,
        source=batch_source_rows(accepted, table),
        keys=schemas.NATURAL_KEYS[table],
        update_cols=schemas.UPDATED_ATTRIBUTES[table],
        id_col=schemas.STAR_ID[table],
        load_ts=load_ts,
        id_start=id_start,
        columns=schemas.STAR[table].fieldNames(),
        stamp=stamp,
    )


def _key_digest(keys: list[str]) -> Column:
    """Half of a key's SHA-256; null if a part of the key is, since such keys match nothing."""
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return F.when(complete, F.substring(conform.row_digest(keys), 1, 16))


def resolve_surrogate_keys(
    accepted: DataFrame, dims: dict[str, DataFrame], load_ts: dt.datetime | None = None
) -> DataFrame:
    """Batch rows with warehouse ids in place of natural keys.

    With ``load_ts`` given, only dimension rows stamped by this load are
    joined: every batch key was matched or inserted by the upserts, so those
    rows are all the join can use, and the join stays batch-sized however
    large the dimensions grow.  Without it (loads that restamp only changed
    rows), the dimensions are first semi-joined to the batch's staged keys,
    which is broadcast when small.

    Large tables are shuffled for each join, so rows meet on 16-byte digests of
    their keys, not on the names and descriptions themselves.
    """

    def side(table: str) -> DataFrame:
        keys = schemas.NATURAL_KEYS[table]
        df = dims[table]
        if load_ts is not None:
            df = touched_rows(df, load_ts)
        else:
            df = df.join(stage(accepted.select(*keys).distinct(), "batch-keys"), keys, "left_semi")
        return df.select(schemas.STAR_ID[table], _key_digest(keys).alias(f"_{table}"))

    return (
        accepted.select(
            *[_key_digest(schemas.NATURAL_KEYS[table]).alias(f"_{table}") for table in DIMENSIONS],
            "order_created_date",
            "order_completion_date",
            "order_status",
        )
        .join(side("d_craftsman"), "_d_craftsman")
        .join(side("d_customer"), "_d_customer")
        .join(side("d_product"), "_d_product")
        .select(
            "product_id",
            "craftsman_id",
            "customer_id",
            "order_created_date",
            "order_completion_date",
            "order_status",
        )
    )


def upsert_order_fact(
    facts: DataFrame, keyed: DataFrame, load_ts: dt.datetime, id_start: int, stamp: str = "touched", by_date: bool = False
) -> DataFrame:
    """Upsert of resolved batch rows into ``f_order``, with ``is_new``; ``by_date`` gathers the orders by creation date."""
    table = "f_order"
    return merge_upsert(
        target=facts,
        source=keyed.distinct(),
        keys=schemas.NATURAL_KEYS[table],
        update_cols=schemas.UPDATED_ATTRIBUTES[table],
        id_col=schemas.STAR_ID[table],
        load_ts=load_ts,
        id_start=id_start,
        columns=schemas.STAR[table].fieldNames(),
        stamp=stamp,
        gather_by=["order_created_date", "product_id"] if by_date else None,
    )


def with_natural_keys(orders: DataFrame, dims: dict[str, DataFrame], buyer_columns: list[str] = []) -> DataFrame:
    """``orders`` with the natural keys of their seller, buyer and product, and ``buyer_columns`` of the buyer.

    A catalogue entry, which is a product and its seller, is ordered many times.  So entries get their
    names first, and orders are shuffled only for their buyer and their entry.
    """
    sellers = dims["d_craftsman"].select("craftsman_id", "craftsman_name", "craftsman_email")
    buyers = dims["d_customer"].select("customer_id", "customer_name", "customer_email", *buyer_columns)
    products = dims["d_product"].select(
        "product_id", "product_name", "product_description", "product_price"
    )
    entries = orders.select("product_id", "craftsman_id").distinct().join(products, "product_id").join(sellers, "craftsman_id")
    return orders.join(buyers, "customer_id").join(entries, ["product_id", "craftsman_id"])


def facts_with_natural_keys(
    facts: DataFrame, dims: dict[str, DataFrame], new_after: int, buyer_columns: list[str] = []
) -> DataFrame:
    """``f_order`` with natural keys in place of ids; ``is_new`` for ids above ``new_after``.

    ``buyer_columns`` of the buyers follow their email.
    """
    marked = facts.withColumn("is_new", F.col("order_id") > F.lit(new_after))
    return with_natural_keys(marked, dims, buyer_columns).select(*FACT_OUTPUT[:4], *buyer_columns, *FACT_OUTPUT[4:])


# -- the stateful load --------------------------------------------------------------


@dataclass
class LoadOutcome:
    store: TableStore
    journal: dict
    load_ts: dt.datetime
    steps_run: list[str] = field(default_factory=list)

    def star(self) -> dict[str, DataFrame]:
        return {t: self.store.read(t) for t in STAR_TABLES}

    def base_star(self) -> dict[str, DataFrame]:
        return {t: self.store.read(t, version=self.journal["base"][t]) for t in STAR_TABLES}

    def facts(self) -> DataFrame:
        """Final ``f_order`` with natural keys; ``is_new`` marks facts this load inserted."""
        star = self.star()
        return facts_with_natural_keys(star["f_order"], star, self.journal["max_ids"]["f_order"])


def _journal_path(load_ts: dt.datetime) -> str:
    return f"_loads/{load_ts.strftime('%Y%m%dT%H%M%S%f')}.json"


def warehouse_store(spark: SparkSession, root: str, seed_folder: str | None = None) -> TableStore:
    """A store whose star tables start as the Parquet tables in ``seed_folder``."""
    seeds = {t: table_path(seed_folder, t) for t in STAR_TABLES} if seed_folder else {}
    return TableStore(spark, root, seeds)


def stage_batch(
    store: TableStore, sources: dict[str, DataFrame] | None, conformed: DataFrame | None = None
) -> int:
    """Write the classified batch and its quarantine side table; returns the batch version.

    The batch is the distinct conformed rows of ``sources``, or ``conformed``
    rows given directly (already in the 19-column order shape).
    """
    rows = conform.all_orders(sources) if conformed is None else conformed.select(*schemas.WIDE_COLUMNS)
    classified = quality.classify_batch(rows)
    version = store.write(BATCH_TABLE, classified)
    staged = store.read(BATCH_TABLE, schema=None, version=version)
    store.write(QUARANTINE_TABLE, quality.quarantine_rows(staged))
    return version


def _batch_mark(rows: DataFrame) -> list[int]:
    """Tells batches apart: their number of rows and a hash over them, whatever their order."""
    return list(rows.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64(*schemas.WIDE_COLUMNS)), F.lit(0))).first())


def _mark_of_sent(sources: dict[str, DataFrame] | None, conformed: DataFrame | None) -> list[int]:
    """The mark of the batch that these rows make.  Repeats are found by two hashes, so that no whole rows are shuffled."""
    rows = conform.all_orders(sources) if conformed is None else conformed
    row, nulls = F.xxhash64(*schemas.WIDE_COLUMNS), [F.col(c).isNull() for c in schemas.WIDE_COLUMNS]  # hashes skip nulls
    hashes = rows.select(row.alias("row"), F.xxhash64(F.lit(1), *schemas.WIDE_COLUMNS, *nulls).alias("other")).distinct()
    return list(hashes.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor("row"), F.lit(0))).first())


def stopped_loads(store: TableStore) -> list[dict]:
    """Journals of loads that stopped midway and were neither rejected nor undone."""
    journals = [store.get_json(path) for path in store.list_json("_loads")]
    return [j for j in journals if not j["done"] and not j.get("rejected") and not j.get("undone")]


def load_time_after(store: TableStore, earliest: dt.datetime) -> dt.datetime:
    """``earliest``, or a second after the last load or mart refresh, whichever is later."""
    marks = loads_done(store)[-1:]
    for log in MART_LOGS:
        if store.exists(log):
            marks += [t for t in store.read(log).agg(F.max("load_dttm")).first() if t]
    return max([earliest, *(t + dt.timedelta(seconds=1) for t in marks)])


def loads_done(store: TableStore) -> list[dt.datetime]:
    """Times of all finished loads that were not undone."""
    journals = [store.get_json(path) for path in store.list_json("_loads")]
    return sorted(dt.datetime.fromisoformat(j["load_ts"]) for j in journals if j["done"] and not j.get("undone"))


def _refuse_lossy_load(store: TableStore, load_ts: dt.datetime) -> None:
    """Raise :class:`LoadRefused` if a load at ``load_ts`` would lose rows, its own or others'."""
    for journal in stopped_loads(store):
        if journal["load_ts"] != load_ts.isoformat():
            raise LoadRefused("unfinished", f"the load of {journal['load_ts']} stopped midway; finish or undo it first")
    for log in MART_LOGS:
        if store.exists(log):
            newest = store.read(log).agg(F.max("load_dttm")).first()[0]
            if newest is not None and load_ts <= newest:
                raise LoadRefused("stale_stamp", f"{log} has reached {newest}; a load at {load_ts} would never get there")


def _refuse_broken_star(star: dict[str, DataFrame]) -> None:
    """Raise :class:`LoadRefused` if required values are missing or ids repeat."""
    for check in (quality.check_not_null, quality.check_primary_keys):
        found = check(star).limit(5).collect()
        if found:
            raise LoadRefused("broken_star", f"{check.__name__}: {', '.join(map(str, found))}")


def load_warehouse(
    spark: SparkSession,
    store: TableStore,
    sources: dict[str, DataFrame] | None,
    load_ts: dt.datetime | None = None,
    strict: bool = False,
    on_step: Callable[[str], None] | None = None,
    conformed: DataFrame | None = None,
    from_versions: dict[str, int] | None = None,
    repeats: dt.datetime | None = None,
    stamp: str = "touched",
) -> LoadOutcome:
    """Load one source batch into the star held by ``store``.

    ``load_ts`` is the run time, by default the clock's (UTC), read once.  Loading
    the same batch again under the same time resumes or repeats that load;
    :class:`LoadRefused` is raised, before anything is written, for a load that
    would lose data.

    ``strict`` refuses the whole batch (raising :class:`LoadRejected` with the
    count of rows per broken rule) when any row breaks a rule; otherwise
    rule-breaking rows are set aside and the rest is loaded.  ``on_step`` is
    called with each step's name after it is durably written.  ``conformed``
    replaces ``sources`` with rows already in the order shape, and
    ``from_versions`` names the table versions to start from (by default the
    current ones).  Without either, a load that stopped goes on from the batch it
    staged.  ``repeats`` says that loads from that time on merged a part of these
    rows onto ``from_versions`` before; what they inserted or stamped keeps its id and
    stamp.  ``stamp="changed"`` restamps only rows whose attributes
    change, instead of every matched row.
    """
    load_ts = load_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    jpath = _journal_path(load_ts)
    journal = store.get_json(jpath)
    if journal and journal.get("undone"):
        journal = None
    if journal and journal.get("batch") and (sources is not None or conformed is not None):
        if journal["batch"] != _mark_of_sent(sources, conformed):
            raise LoadRefused("stamp_used", f"another batch was loaded at {load_ts}")
    base = dict(from_versions) if from_versions else {t: store.current_version(t) for t in STAR_TABLES}
    if journal and not journal["done"] and {t: journal["steps"].get(t) for t in STAR_TABLES} == {t: store.current_version(t) for t in STAR_TABLES}:
        # Published, but stopped before the journal said so.
        journal["done"] = True
        store.put_json(jpath, journal)
    if journal is None or not journal["done"]:
        _refuse_lossy_load(store, load_ts)
        if journal is None or journal.get("rejected") or journal["base"] != base:
            journal = _new_journal(store, load_ts, base, from_versions is None, journal) | {"stamp": stamp}
            store.put_json(jpath, journal)
    stamp = journal["stamp"]
    outcome = LoadOutcome(store, journal, load_ts)

    def base_table(t: str, months: list[str] | None = None) -> DataFrame:
        if journal["empty"][t]:
            return spark.createDataFrame([], schemas.STAR[t])
        return store.read(t, version=journal["base"][t], months=months)

    def finish(step: str, version: int) -> None:
        journal["steps"][step] = version
        store.put_json(jpath, journal)
        outcome.steps_run.append(step)
        if on_step:
            on_step(step)

    if "stage" not in journal["steps"]:
        version = stage_batch(store, sources, conformed)
        if strict:
            classified = store.read(BATCH_TABLE, schema=None, version=version)
            if classified.where(F.size("_reasons") > 0).limit(1).count() > 0:
                store.put_json(jpath, {**journal, "rejected": True})
                raise LoadRejected(quality.reason_totals(classified))
        journal["batch"] = _batch_mark(store.read(BATCH_TABLE, schema=None, version=version))
        finish("stage", version)
    batch = store.read(BATCH_TABLE, schema=None, version=journal["steps"]["stage"])
    accepted = quality.accepted_rows(batch)

    def first_free_id(t: str) -> int:
        return journal["max_ids"][t] if repeats is None else max_id(store.read(t), schemas.STAR_ID[t])

    def marked(t: str, merged: DataFrame) -> DataFrame:
        if repeats is not None:
            keys, attributes, id_col = schemas.NATURAL_KEYS[t], schemas.UPDATED_ATTRIBUTES[t], schemas.STAR_ID[t]
            merged = keep_earlier_marks(merged, store.read(t), keys, attributes, id_col, journal["max_ids"][t], load_ts, repeats)
        return merged.drop("is_new")

    dims: dict[str, DataFrame] = {}
    for table in DIMENSIONS:
        if table not in journal["steps"]:
            merged = marked(table, upsert_dimension(base_table(table), accepted, table, load_ts, first_free_id(table), stamp))
            finish(table, store.write(table, merged, cluster_by="load_dttm", publish=False))
        dims[table] = store.read(table, version=journal["steps"][table])

    if "f_order" not in journal["steps"]:
        keyed = resolve_surrogate_keys(accepted, dims, load_ts if stamp == "touched" and repeats is None else None)
        by_month = store.months("f_order", journal["base"]["f_order"]) is not None
        months = touched_months(accepted) if by_month else None
        by_date = repeats is None  # earlier marks are joined afterwards, which scatters the rows again
        merged = upsert_order_fact(base_table("f_order", months), keyed, load_ts, first_free_id("f_order"), stamp, by_date)
        finish("f_order", write_facts(store, marked("f_order", merged), journal["base"]["f_order"], months, gathered=by_date))

    if not journal["done"]:
        # The rows that this load wrote; all others have been checked before.
        _refuse_broken_star({t: touched_rows(store.read(t, version=journal["steps"][t], since=load_ts - dt.timedelta(microseconds=1)), load_ts) for t in STAR_TABLES})
        store.publish({t: journal["steps"][t] for t in STAR_TABLES})
        journal["done"] = True
        store.put_json(jpath, journal)
    return outcome


def _new_journal(
    store: TableStore, load_ts: dt.datetime, base: dict[str, int], check: bool, kept: dict | None
) -> dict:
    """The journal of a load that starts on the versions ``base``; a batch staged by ``kept`` stays."""
    empty = {t: base[t] == 0 and t not in store.seeds for t in STAR_TABLES}
    star = {t: store.read(t, version=base[t]) for t in STAR_TABLES if not empty[t]}
    # Loads add only rows with new ids and all required values, so tables are checked once, as they are given.
    if check and not any(base.values()) and not any(empty.values()):
        _refuse_broken_star(star)

    def highest(t: str) -> int:
        months = None if empty[t] else store.months(t, base[t])
        if months is not None:
            return max((m["highest"] for m in months.values()), default=0)
        return 0 if empty[t] else max_id(star[t], schemas.STAR_ID[t])

    journal = {
        "load_ts": load_ts.isoformat(), "base": base, "max_ids": {t: highest(t) for t in STAR_TABLES},
        "empty": empty, "steps": {}, "done": False,
    }
    if kept and kept.get("batch"):
        journal |= {"batch": kept["batch"], "steps": {"stage": kept["steps"]["stage"]}}
    return journal


def touched_months(accepted: DataFrame) -> list[str]:
    """Creation months of batch rows, a bounded list of the calendar."""
    return sorted(r[0] for r in accepted.select(month_label("order_created_date")).distinct().collect())


def write_facts(
    store: TableStore, facts: DataFrame, base: int, months: list[str] | None, publish: bool = False, gathered: bool = False
) -> int:
    """Write ``f_order`` by month: all of it, or ``months`` in place of those of version ``base``."""
    return store.write_months(
        "f_order", facts, month_label("order_created_date"), "order_id", base, months, sort_by=["load_dttm"], publish=publish,
        gathered=gathered,
    )


def finish_stopped_load(spark: SparkSession, store: TableStore) -> list[dt.datetime]:
    """Finish a load that stopped midway, from the batch it staged; returns the times of finished loads.

    The extracts may have been replaced since.  A load that stopped before its batch was staged
    has changed nothing and is given up, so that its time and the next load are free.
    """
    finished = []
    for journal in stopped_loads(store):
        load_ts = dt.datetime.fromisoformat(journal["load_ts"])
        if "stage" in journal["steps"]:
            load_warehouse(spark, store, None, load_ts)
            finished.append(load_ts)
        else:
            give_up_load(store, load_ts)
    return finished


def written_versions(store: TableStore, load_ts: dt.datetime) -> dict[str, int | None]:
    """The star versions that a load has written so far."""
    steps = (store.get_json(_journal_path(load_ts)) or {"steps": {}})["steps"]
    return {t: steps.get(t) for t in STAR_TABLES}


def load_finished(store: TableStore, load_ts: dt.datetime) -> bool:
    journal = store.get_json(_journal_path(load_ts))
    return bool(journal and journal["done"] and not journal.get("undone"))


def give_up_load(store: TableStore, load_ts: dt.datetime) -> None:
    """Forget a load, so that its time is free and it stops no other; its tables must not be published."""
    journal = store.get_json(_journal_path(load_ts))
    if journal:
        store.put_json(_journal_path(load_ts), {**journal, "undone": True})


# -- jobs over a folder holding sources and the current star ---------------------------


def _fresh_store(spark: SparkSession, folder: str, label: str, seeded: bool = True) -> TableStore:
    return warehouse_store(spark, new_run_dir(spark, label), folder if seeded else None)


def run_load_warehouse(spark: SparkSession, folder: str, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Load the batch in ``folder`` into a copy-on-write star seeded from ``folder``."""
    store = _fresh_store(spark, folder, "load")
    return load_warehouse(spark, store, read_sources(spark, folder), load_ts).facts()


def run_load_warehouse_strict(spark: SparkSession, folder: str, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """All-or-nothing load: the broken rules and their row counts, or no rows after a load."""
    store = _fresh_store(spark, folder, "strict-load")
    try:
        load_warehouse(spark, store, read_sources(spark, folder), load_ts, strict=True)
    except LoadRejected as rejected:
        return rejected.reasons
    return spark.createDataFrame([], "reason string, rows bigint")


def run_initial_load(spark: SparkSession, folder: str, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """First load into an empty warehouse: every loaded row is new."""
    store = _fresh_store(spark, folder, "initial-load", seeded=False)
    return load_warehouse(spark, store, read_sources(spark, folder), load_ts).facts()


def prepared_load(spark: SparkSession, folder: str, label: str, load_ts: dt.datetime = LOAD_TS) -> LoadOutcome:
    """Run the load on a fresh store and return its outcome, for jobs that inspect it."""
    store = _fresh_store(spark, folder, label)
    return load_warehouse(spark, store, read_sources(spark, folder), load_ts)


def _store_restated_months(outcome: LoadOutcome) -> None:
    """Store the months before the load's own in which it touched orders."""
    month = F.trunc("order_created_date", "month")
    touched = touched_rows(outcome.store.read("f_order"), outcome.load_ts).select(month.alias("month")).distinct()
    past = touched.where(F.col("month") < F.lit(outcome.load_ts.date().replace(day=1)))
    outcome.store.write(RESTATED_TABLE, past.withColumn("load_ts", ntz(outcome.load_ts)))


def run_fact_partition_merge(
    spark: SparkSession, folder: str, first_ts: dt.datetime = LOAD_TS, second_ts: dt.datetime = NEXT_LOAD_TS
) -> DataFrame:
    """Load the batch in ``folder`` and the one after it; which months of the order fact the second one rewrote."""
    first = prepared_load(spark, folder, "month-merge", first_ts)
    second = load_warehouse(spark, first.store, read_next_sources(spark, folder), second_ts)
    touched = F.col("load_dttm") == ntz(second_ts)
    is_new = F.col("order_id") > second.journal["max_ids"]["f_order"]
    return second.star()["f_order"].groupBy(month_label("order_created_date").alias("report_period")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(touched & is_new).alias("inserted"),
        F.count_if(touched & ~is_new).alias("matched"),
        F.bool_or(touched).alias("replaced"),
        F.max("load_dttm").alias("latest_load"),
    )


def run_load_two_batches(
    spark: SparkSession, folder: str, first_ts: dt.datetime = LOAD_TS, second_ts: dt.datetime = NEXT_LOAD_TS
) -> DataFrame:
    """Load the batch in ``folder`` and the one after it; which load inserted and touched each order."""
    first = prepared_load(spark, folder, "two-batches", first_ts)
    _store_restated_months(first)
    by_first = touched_rows(first.star()["f_order"], first_ts).select("order_id", F.lit(True).alias("touched_by_1"))
    second = load_warehouse(spark, first.store, read_next_sources(spark, folder), second_ts)
    _store_restated_months(second)
    star, order = second.star(), F.col("order_id")
    known = [outcome.journal["max_ids"]["f_order"] for outcome in (first, second)]
    facts = star["f_order"].join(by_first, "order_id", "left")  # while the rows are still narrow
    for table in reversed(DIMENSIONS):  # the largest first
        names = [schemas.STAR_ID[table], *schemas.NATURAL_KEYS[table]]
        facts = facts.join(star[table].select(*names), schemas.STAR_ID[table])
    return (
        facts.withColumn("inserted_by", F.when(order > known[1], 2).when(order > known[0], 1).otherwise(0))
        .withColumn("touched_by_1", F.coalesce("touched_by_1", F.lit(False)))
        .withColumn("touched_by_2", F.col("load_dttm") == ntz(second_ts))
        .select("order_id", *FACT_OUTPUT[:-1], "inserted_by", "touched_by_1", "touched_by_2")
    )
