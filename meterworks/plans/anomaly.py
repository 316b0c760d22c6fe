"""Anomaly jobs and reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.time import instant, last_complete_hour
from meterworks.operators import anomalies, metering
from meterworks.plans import settings as S
from meterworks.plans.billing import _store, commit_key, current_flags, current_invoices
from meterworks.sources.store import Store
from meterworks.sources.tables import TableFolder


def recent_windows(t: TableFolder, as_of, span: timedelta = timedelta(days=30)) -> DataFrame:
    """Hourly windows from ``as_of - span`` (hour-truncated) through the last complete hour;
    the scan reads only that slice of the events."""
    lo = (instant(as_of) - span).replace(minute=0, second=0, microsecond=0)
    hi = last_complete_hour(as_of) + timedelta(hours=1)
    ev = t.usage_events.filter((F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi)))
    return metering.hourly_windows(ev)


def usage_spikes(spark: SparkSession, tables_dir: str, as_of: str = S.REPORT_AS_OF) -> DataFrame:
    """Customers whose last complete hour exceeds 10 x their 30-day mean hourly usage."""
    t = TableFolder(spark, tables_dir)
    return anomalies.usage_spikes(recent_windows(t, as_of), as_of)


def usage_drops(spark: SparkSession, tables_dir: str, as_of: str = S.REPORT_AS_OF) -> DataFrame:
    """Customers with usage the hour before the last complete hour and none in it."""
    t = TableFolder(spark, tables_dir)
    return anomalies.usage_drops(recent_windows(t, as_of, timedelta(hours=2)), as_of)


def invoice_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's earliest invoice over three times its previous one."""
    return anomalies.invoice_spikes(TableFolder(spark, tables_dir).invoices)


def detect_anomalies(spark: SparkSession, tables_dir: str, store: Store | None = None,
                     as_of: str = S.REPORT_AS_OF, windows_built_at: str | None = S.WINDOWS_BUILT_AT
                     ) -> DataFrame:
    """The anomaly job at one instant; appends new flags as open. A second run at the
    same instant adds no flag. Returns the flags this run raised."""
    t = TableFolder(spark, tables_dir)
    st = _store(spark, store)
    commit = "anomalies-" + commit_key(instant(as_of).isoformat())
    invoices, _ = current_invoices(t, st, exclude_commit=commit)
    found = anomalies.detect_anomalies(recent_windows(t, as_of), invoices,
                                       current_flags(t, st, exclude_commit=commit),
                                       windows_built_at, as_of)
    staged = st.stage(found, f"anomalies-{commit}")
    st.write("anomaly_flags", staged.select(
        anomalies.flag_id(F.col("customer_id"), F.col("signal_type"), F.col("flagged_at")).alias("id"),
        "customer_id", "signal_type", "value", "threshold", "flagged_at",
        F.lit(None).cast("timestamp").alias("resolved_at")), commit)
    return staged


def open_anomalies_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's open signals, how many flags are open and the latest."""
    t = TableFolder(spark, tables_dir)
    return anomalies.open_anomalies_by_customer(t.anomaly_flags, t.customers)


def anomaly_feed(spark: SparkSession, tables_dir: str, as_of: str = S.REPORT_AS_OF) -> DataFrame:
    """The newest four open flags of the last 30 days with a severity label."""
    return anomalies.anomaly_feed(TableFolder(spark, tables_dir).anomaly_flags, as_of)


def anomaly_daily_counts(spark: SparkSession, tables_dir: str, as_of: str = S.REPORT_AS_OF) -> DataFrame:
    """Flags in twelve rolling 24-hour buckets ending at as_of, resolved ones included."""
    return anomalies.anomaly_daily_counts(TableFolder(spark, tables_dir).anomaly_flags, as_of)


def anomaly_history(spark: SparkSession, tables_dir: str, first_check: str = S.FIRST_CHECK,
                    last_check: str = S.INVOICE_RUN_AT) -> DataFrame:
    """All usage flags that hourly checks over the whole history would have raised."""
    return anomalies.anomaly_history(metering.hourly_windows(TableFolder(spark, tables_dir).usage_events),
                                     first_check, last_check)
