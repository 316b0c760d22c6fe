"""Streaming ingest, window and payment jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators import anomalies, metering
from meterworks.plans import settings as S
from meterworks.plans.billing import (_store, commit_key, current_flags, current_invoices, merge_into_window_store,
                                      stored_events)
from meterworks.plans.ingest import ingest_batches, unseen_batches
from meterworks.plans.ledger import apply_notices, settle_in_order
from meterworks.schemas import TABLES
from meterworks.sources.store import Store
from meterworks.sources.tables import TableFolder


def _source(spark: SparkSession, path: str, name: str, max_files: int | None) -> DataFrame:
    """A file stream of one table. A single-file table is read through a glob of its
    name, since a stream source lists a folder or a pattern."""
    if path.endswith(".parquet") and not path.endswith("/"):
        path = path[:-len(".parquet")] + "*.parquet"
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    query = (stream.writeStream.outputMode(mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _checkpoint(st: Store, name: str, checkpoint: str | None) -> str:
    return checkpoint or os.path.join(st.root, "_checkpoints", name)


def stream_ingest_events(spark: SparkSession, tables_dir: str, store: Store | None = None,
                         source: str | None = None, checkpoint: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Ingest ``event_batches`` read as a stream, with the batch ingest's rules.

    Every micro-batch is ingested under a commit named for the checkpoint and batch; receipts,
    quarantine and processed ids are written as in the batch job. Request ids never
    expire and events are never dropped for age. Files may arrive in any order: of events with one
    request id, that of the lowest ``seq`` is kept. Returns the events stored by the stream so far.
    """
    t = TableFolder(spark, tables_dir)
    st = _store(spark, store)
    folder = _checkpoint(st, "ingest", checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        commit = f"stream-{commit_key(folder)}-{batch_id:012d}"
        todo = unseen_batches(st, batch, exclude_commit=commit)
        ingest_batches(t, st, todo, commit, any_order=True)

    _run(_source(spark, source or t.path("event_batches"), "event_batches", max_files), handle,
         folder)
    return (stored_events(st).filter(F.col("batch_id").isNotNull())
            .select("request_id", "batch_id", "customer_id", "api_key_id", "endpoint", "units",
                    "timestamp", "status"))


def stream_hourly_windows(spark: SparkSession, tables_dir: str, store: Store | None = None,
                          source: str | None = None, checkpoint: str | None = None,
                          max_files: int | None = None, as_of: str | None = S.REPORT_AS_OF) -> DataFrame:
    """Keep the hourly window store current while usage events arrive as a stream.

    The stream's state holds the ids of all events seen and the total of every customer and hour, and
    neither expires: copies count once and an event of any age updates its hour, without stored
    events being read again. The totals that a micro-batch changed replace those in the window store;
    then anomaly detection runs. The state belongs to the checkpoint, so a new checkpoint must read its
    source from the start.
    """
    t = TableFolder(spark, tables_dir)
    st = _store(spark, store)
    folder = _checkpoint(st, "windows", checkpoint)

    def handle(changed: DataFrame, batch_id: int) -> None:
        commit = f"stream-{commit_key(folder)}-{batch_id:012d}"
        totals = st.stage(changed, f"windows-{commit}")
        if totals.isEmpty():
            return
        merge_into_window_store(st, totals, commit)
        if as_of is not None:
            stored = st.read_partitioned("usage_windows").drop("window_month")
            invoices, _ = current_invoices(t, st)
            found = anomalies.detect_anomalies(stored, invoices, current_flags(t, st, commit),
                                               as_of, as_of)
            st.write("anomaly_flags", found.select(
                anomalies.flag_id(F.col("customer_id"), F.col("signal_type"), F.col("flagged_at"))
                .alias("id"), "customer_id", "signal_type", "value", "threshold", "flagged_at",
                F.lit(None).cast("timestamp").alias("resolved_at")), commit)

    events = _source(spark, source or t.path("usage_events"), "usage_events", max_files)
    _run(metering.running_windows(events), handle, folder, mode="update")
    return st.read_partitioned("usage_windows").select("customer_id", "window_start", "units_total")


def stream_payments(spark: SparkSession, tables_dir: str, store: Store | None = None,
                    source: str | None = None, checkpoint: str | None = None,
                    max_files: int | None = None, secret: bytes = S.PAYMENT_SECRET) -> DataFrame:
    """Apply payment notices read as a stream to invoice statuses.

    Each micro-batch compares its deliveries with those already processed and records the
    first ones and the status changes. Files may arrive in any order: the notice of the lowest
    ``seq`` counts, and what a later one of its delivery did is taken back. Returns every invoice with its current status.
    """
    t = TableFolder(spark, tables_dir)
    st = _store(spark, store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_notices(t, st, batch, secret)
        settle_in_order(t, st)

    _run(_source(spark, source or t.path("payment_log"), "payment_log", max_files), handle,
         _checkpoint(st, "payments", checkpoint))
    invoices, _ = current_invoices(t, st)
    return invoices.select(F.col("id").alias("invoice_id"), "status")
