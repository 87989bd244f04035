"""Merging arriving order rows into the star continuously.

Each micro-batch of distinct conformed rows is appended to the stream's
staging folder (one folder per batch id, replaced if the batch is replayed),
then the warehouse load merges *all* rows staged so far onto the star that the
stream started from, stamped with the batch's own load time.
Because every merge sees every row that has arrived, a natural key sent
with conflicting attributes in two different micro-batches is set aside
exactly as in a single nightly load, and the final star does not depend on
arrival order or batch bounds.  Rows that earlier micro-batches merged keep
their ids and stamps.  A replayed batch finds its load journal and
resumes or skips it, so no batch is applied twice.

If anything else has changed the star in between, such as a nightly load, the
stream goes on from the star as it is now, with the rows that arrive from then on.

The price is that each merge re-reads the rows staged since the stream's
starting point; the tables it writes are new versions, so readers never see a partial merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas
from starmart.defaults import LOAD_TS
from starmart.plans import warehouse
from starmart.session import new_run_dir
from starmart.sources.store import TableStore
from starmart.streaming import feeds

FACT_COLUMNS = [c for c in warehouse.FACT_OUTPUT if c not in ("load_dttm", "is_new")]
PLACE = "_stream/place.json"
_STAGED = schemas.struct([*schemas.WIDE.fields, T.StructField("batch", T.LongType())])


def _star_versions(store: TableStore) -> dict[str, int]:
    return {t: store.current_version(t) for t in warehouse.STAR_TABLES}


def _place_batch(store: TableStore, batch_id: int, first_load: dt.datetime) -> dict:
    """Where a micro-batch starts: table versions, the first batch merged onto them, and load times.

    The place is stored before the merge, so a replay finds it again.  Versions other than those the
    stream wrote last were written by someone else; they are the new starting point.
    """
    current, place = _star_versions(store), store.get_json(PLACE)
    if place and place["batch"] == batch_id and warehouse.load_finished(store, dt.datetime.fromisoformat(place["load_ts"])):
        return {**place, "merged": True}
    own = place and current in (place["before"], warehouse.written_versions(store, dt.datetime.fromisoformat(place["load_ts"])))
    if own and place["batch"] == batch_id:
        return place
    load_ts = warehouse.load_time_after(store, first_load + dt.timedelta(seconds=batch_id)).isoformat()
    if own:
        place = {**place, "batch": batch_id, "before": current, "load_ts": load_ts}
    else:
        if place and place["batch"] == batch_id:
            warehouse.give_up_load(store, dt.datetime.fromisoformat(place["load_ts"]))
        place = {"batch": batch_id, "before": current, "load_ts": load_ts, "start": current, "first_batch": batch_id, "first_ts": load_ts}
    store.put_json(PLACE, place)
    return place


def start_upsert(
    spark: SparkSession,
    feed_paths: dict[str, str],
    reference: dict[str, DataFrame],
    store: TableStore,
    run: str,
    first_load: dt.datetime = LOAD_TS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    staged_dir = f"{run}/staged"
    stream = feeds.distinct_stream(
        feeds.conformed_stream(feeds.order_feeds(spark, feed_paths, max_files_per_trigger), reference)
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        place = _place_batch(store, batch_id, first_load)
        if place.get("merged"):
            return
        batch.write.mode("overwrite").parquet(f"{staged_dir}/batch={batch_id:012d}")
        staged = spark.read.schema(_STAGED).parquet(staged_dir).where(F.col("batch") >= place["first_batch"])
        warehouse.load_warehouse(
            spark,
            store,
            None,
            dt.datetime.fromisoformat(place["load_ts"]),
            conformed=staged.drop("batch"),
            from_versions=place["start"],
            repeats=dt.datetime.fromisoformat(place["first_ts"]) if batch_id != place["first_batch"] else None,
        )

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{run}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def run_stream_upsert_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream-upsert")
    store = warehouse.warehouse_store(spark, f"{run}/tables", folder)
    query = start_upsert(spark, feeds.feed_paths(folder), feeds.reference_data(spark, folder), store, run)
    query.awaitTermination()
    star = {t: store.read(t) for t in warehouse.STAR_TABLES}
    return warehouse.facts_with_natural_keys(star["f_order"], star, 0).select(*FACT_COLUMNS)
