"""Continuous staging of the order feeds, with quarantine of rule-breaking rows.

Staging appends each distinct conformed row once to a Parquet folder with
the file sink, whose commit log and the query checkpoint make the output
exactly-once across restarts.  Quarantine routing uses ``foreachBatch``:
every micro-batch is written to folders named by its batch id, replacing
any earlier attempt of the same batch, so a replayed batch is never counted
twice.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas
from starmart.operators import quality
from starmart.session import new_run_dir
from starmart.streaming import feeds


def start_ingest(
    spark: SparkSession,
    feed_paths: dict[str, str],
    reference: dict[str, DataFrame],
    staging_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start staging every distinct conformed row of the feeds into ``staging_dir``."""
    stream = feeds.distinct_stream(
        feeds.conformed_stream(feeds.order_feeds(spark, feed_paths, max_files_per_trigger), reference)
    )
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start(staging_dir)


def read_staged(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Rows committed by the file sink (its log excludes files of failed attempts)."""
    return spark.read.schema(schemas.WIDE).parquet(staging_dir)


def run_stream_ingest_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the order feeds stored in ``folder`` as a stream; returns the staged rows."""
    run = new_run_dir(spark, "ingest")
    query = start_ingest(
        spark, feeds.feed_paths(folder), feeds.reference_data(spark, folder), f"{run}/staged", f"{run}/checkpoint"
    )
    query.awaitTermination()
    return read_staged(spark, f"{run}/staged")


def ingest_with_restart(
    spark: SparkSession,
    feed_paths: dict[str, str],
    reference: dict[str, DataFrame],
    run: str,
    batches_before_stop: int = 1,
    max_files_per_trigger: int = 1,
    poll_seconds: float = 0.2,
) -> DataFrame:
    """Stop the ingest stream after some micro-batches, restart it from its checkpoint, drain it."""
    staging, checkpoint = f"{run}/staged", f"{run}/checkpoint"
    first = start_ingest(
        spark, feed_paths, reference, staging, checkpoint, max_files_per_trigger, available_now=False
    )
    try:
        while first.isActive and len(first.recentProgress) < batches_before_stop:
            time.sleep(poll_seconds)
    finally:
        first.stop()
    second = start_ingest(spark, feed_paths, reference, staging, checkpoint, max_files_per_trigger)
    second.awaitTermination()
    return read_staged(spark, staging)


# -- quarantine as rows arrive ---------------------------------------------------------------


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id:012d}")


def start_quarantine(
    spark: SparkSession,
    feed_paths: dict[str, str],
    reference: dict[str, DataFrame],
    run: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Route each distinct arriving row to ``run/valid`` or, with its reasons, ``run/quarantine``.

    Only the per-row rules apply; a natural-key conflict needs the whole batch
    and is judged when the staged rows are loaded.
    """
    stream = feeds.distinct_stream(
        feeds.conformed_stream(feeds.order_feeds(spark, feed_paths, max_files_per_trigger), reference)
    )

    def route(batch: DataFrame, batch_id: int) -> None:
        flagged = quality.row_reasons(batch).persist()
        try:
            _write_batch(flagged.where(F.size("_reasons") > 0), f"{run}/quarantine", batch_id)
            _write_batch(flagged.where(F.size("_reasons") == 0).drop("_reasons"), f"{run}/valid", batch_id)
        finally:
            flagged.unpersist()

    return (
        stream.writeStream.foreachBatch(route)
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def quarantine_summary(spark: SparkSession, run: str) -> DataFrame:
    """Quarantined rows per order key and rule, over every committed batch."""
    rows = spark.read.parquet(f"{run}/quarantine").drop("batch")
    return quality.quarantine_rows(rows)


def run_stream_quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream-quarantine")
    query = start_quarantine(spark, feeds.feed_paths(folder), feeds.reference_data(spark, folder), run)
    query.awaitTermination()
    return quarantine_summary(spark, run)
