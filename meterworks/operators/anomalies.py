"""Anomaly signals: usage spikes and drops from hourly windows, invoice spikes.

``H`` is the last complete hour, ``date_trunc('hour', as_of - 1 hour)``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.time import instant, last_complete_hour

SPIKE_FACTOR = 10
INVOICE_SPIKE_FACTOR = 3
FRESHNESS = timedelta(hours=2)


def usage_spikes(windows: DataFrame, as_of) -> DataFrame:
    """Customers whose units at H exceed 10 x their mean over ``[as_of - 30 days, H)``.

    The mean is over existing windows only (empty hours are not zeros) and the lower
    bound is not truncated to the hour. ``units_H * n > 10 * s`` is compared exactly in
    integers. Columns: customer_id, value (units at H), threshold (10 * mean).
    """
    t, h = instant(as_of), last_complete_hour(as_of)
    lo = t - timedelta(days=30)
    w = windows.filter((F.col("window_start") >= F.lit(lo)) & (F.col("window_start") <= F.lit(h)))
    at_h = F.col("window_start") == F.lit(h)
    g = (w.groupBy("customer_id")
         .agg(F.sum(F.when(at_h, F.col("units_total"))).alias("units_h"),
              F.count(F.when(~at_h, 1)).alias("n"),
              F.sum(F.when(~at_h, F.col("units_total"))).alias("s")))
    spike = (F.col("units_h").isNotNull() & (F.col("s") > 0)
             & (F.col("units_h") * F.col("n") > F.col("s") * SPIKE_FACTOR))
    return (g.filter(spike)
            .select("customer_id", F.col("units_h").cast("double").alias("value"),
                    (F.col("s").cast("double") * SPIKE_FACTOR / F.col("n")).alias("threshold")))


def usage_drops(windows: DataFrame, as_of) -> DataFrame:
    """Customers with units > 0 at ``H - 1h`` and no positive window at ``H``.
    Columns: customer_id, value 0, threshold 1."""
    h = last_complete_hour(as_of)
    before = windows.filter((F.col("window_start") == F.lit(h - timedelta(hours=1)))
                            & (F.col("units_total") > 0)).select("customer_id").distinct()
    now = windows.filter((F.col("window_start") == F.lit(h))
                         & (F.col("units_total") > 0)).select("customer_id")
    return (before.join(now, "customer_id", "left_anti")
            .select("customer_id", F.lit(0.0).alias("value"), F.lit(1.0).alias("threshold")))


def invoice_spikes(invoices: DataFrame) -> DataFrame:
    """Each customer's earliest invoice over 3 x its previous one (previous total > 0).

    The previous invoice is the one with the latest earlier ``period_start``, any status,
    even across gaps. Invoices of one period are taken by id: the greatest as the previous one, the
    smallest that is over as the result. Columns: customer_id, period_start, value, threshold.
    """
    per_period = (invoices.groupBy("customer_id", "period_start")
                  .agg(F.max(F.struct("id", "total_minor")).alias("_i"))
                  .select("customer_id", "period_start", F.col("_i.total_minor").alias("total")))
    w = Window.partitionBy("customer_id").orderBy("period_start")
    cur = invoices.select("id", "customer_id", "period_start", "total_minor")
    prev = per_period.withColumn("next_start", F.lead("period_start").over(w))
    j = cur.join(prev.select("customer_id", F.col("next_start").alias("period_start"),
                             F.col("total").alias("prev_total")),
                 ["customer_id", "period_start"], "inner")
    cand = j.filter((F.col("prev_total") > 0)
                    & (F.col("total_minor") > F.col("prev_total") * INVOICE_SPIKE_FACTOR))
    first = (cand.groupBy("customer_id")
             .agg(F.min(F.struct("period_start", "id", "total_minor", "prev_total")).alias("_c")))
    return first.select("customer_id", F.col("_c.period_start").alias("period_start"),
                        F.col("_c.total_minor").cast("double").alias("value"),
                        (F.col("_c.prev_total") * INVOICE_SPIKE_FACTOR).cast("double")
                        .alias("threshold"))


def new_flags(candidates: DataFrame, flags: DataFrame, as_of) -> DataFrame:
    """Drop candidates that already have an open flag of that customer and signal;
    at most one per customer and signal. Adds flagged_at = as_of."""
    open_ = (flags.filter(F.col("resolved_at").isNull())
             .select("customer_id", "signal_type").distinct())
    one = candidates.dropDuplicates(["customer_id", "signal_type"])
    return (one.join(open_, ["customer_id", "signal_type"], "left_anti")
            .withColumn("flagged_at", F.lit(instant(as_of))))


def detect_anomalies(windows: DataFrame, invoices: DataFrame, flags: DataFrame,
                     windows_built_at, as_of) -> DataFrame:
    """The anomaly job at one instant, gated on fresh windows.

    Emits nothing when the windows were never built or were built over 2 hours before
    ``as_of``. Columns: customer_id, signal_type, value, threshold, flagged_at.
    """
    t = instant(as_of)
    fresh = windows_built_at is not None and t - instant(windows_built_at) <= FRESHNESS
    cands = (usage_spikes(windows, t).withColumn("signal_type", F.lit("usage_spike"))
             .unionByName(usage_drops(windows, t).withColumn("signal_type", F.lit("usage_drop")))
             .unionByName(invoice_spikes(invoices).drop("period_start")
                          .withColumn("signal_type", F.lit("invoice_spike"))))
    if not fresh:
        cands = cands.limit(0)
    return new_flags(cands, flags, t).select("customer_id", "signal_type", "value",
                                             "threshold", "flagged_at")


def flag_id(customer_id, signal_type, flagged_at) -> F.Column:
    h = F.sha2(F.concat_ws("|", F.lit("anomaly_flag"), customer_id, signal_type,
                           F.date_format(flagged_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def open_anomalies_by_customer(flags: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer with open flags: name, sorted distinct signals, count, latest time."""
    open_ = flags.filter(F.col("resolved_at").isNull())
    g = (open_.groupBy("customer_id")
         .agg(F.array_sort(F.collect_set("signal_type")).alias("signals"),
              F.count("*").alias("open_flags"), F.max("flagged_at").alias("latest_flagged_at")))
    names = customers.select(F.col("id").alias("customer_id"), "name")
    return (g.join(names, "customer_id", "left")
            .select("customer_id", "name", "signals", "open_flags", "latest_flagged_at"))


def severity(signal_type) -> F.Column:
    return (F.when(signal_type.isin("usage_spike", "invoice_spike"), "high")
            .when(signal_type.isin("usage_drop", "request_id_flood"), "med").otherwise("low"))


def anomaly_feed(flags: DataFrame, as_of, days: int = 30, k: int = 4) -> DataFrame:
    """Newest ``k`` open flags flagged in ``[as_of - days, as_of]``, with severity."""
    t = instant(as_of)
    c = flags.filter(F.col("resolved_at").isNull()
                     & (F.col("flagged_at") >= F.lit(t - timedelta(days=days)))
                     & (F.col("flagged_at") <= F.lit(t)))
    top = c.orderBy(F.col("flagged_at").desc(), F.col("id").desc()).limit(k)
    w = Window.orderBy(F.col("flagged_at").desc(), F.col("id").desc())
    return top.select(F.row_number().over(w).alias("rank"), "id", "customer_id", "signal_type",
                      severity(F.col("signal_type")).alias("severity"), "flagged_at")


def anomaly_daily_counts(flags: DataFrame, as_of, buckets: int = 12) -> DataFrame:
    """Flags (resolved ones too) in ``buckets`` rolling 24-hour buckets ending at as_of."""
    t = instant(as_of)
    spark = flags.sparkSession
    age_us = F.unix_micros(F.lit(t)) - F.unix_micros("flagged_at")
    day_us = 24 * 3600 * 1_000_000
    counted = (flags.filter((age_us >= 0) & (age_us < buckets * day_us))
               .groupBy(F.floor(age_us / day_us).cast("int").alias("bucket"))
               .agg(F.count("*").alias("flags")))
    spine = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    return (spine.join(counted, "bucket", "left")
            .select("bucket",
                    (F.lit(t) - F.make_dt_interval(days=F.col("bucket") + 1)).alias("bucket_start"),
                    F.coalesce("flags", F.lit(0).cast("bigint")).alias("flags")))


def anomaly_history(windows: DataFrame, first_check, last_check) -> DataFrame:
    """The spike and drop flags that hourly checks from ``first_check`` to ``last_check`` would have
    opened, and when they would have been resolved.

    A flag opens at the first check whose signal holds and stays open until the first later check
    without a spike or, for a drop, with usage again. One that is open after the last check has no
    ``resolved_at``. Nothing is replayed step by step: hours in a row with a spike form one flag, and a
    drop lies between two hours with usage. A customer has at most one row per hour, so that a
    customer's windows stay small however many events it sends.
    Columns: customer_id, signal_type, flagged_at, resolved_at, value, threshold.
    """
    first, last = instant(first_check), instant(last_check)
    hour = F.expr("INTERVAL 1 HOUR")
    by_time = Window.partitionBy("customer_id").orderBy("at")
    w = windows.select("customer_id", "window_start", "units_total", F.unix_timestamp("window_start").alias("at"))
    month = by_time.rangeBetween(3600 - 30 * 86400, -1)

    def until(check):
        return F.when(check <= F.lit(last), check)
    spikes = (w.select("*", F.count("*").over(month).alias("n"), F.sum("units_total").over(month).alias("s"))
              .filter((F.col("s") > 0) & (F.col("units_total") * F.col("n") > F.col("s") * SPIKE_FACTOR))
              .withColumn("check", F.col("window_start") + hour)
              .filter(F.col("check").between(F.lit(first), F.lit(last)))
              .withColumn("run", F.col("at") - 3600 * F.row_number().over(by_time))
              .groupBy("customer_id", "run")
              .agg(F.min(F.struct("check", "units_total", "n", "s")).alias("o"), F.max("check").alias("end"))
              .select("customer_id", F.lit("usage_spike").alias("signal_type"), F.col("o.check").alias("flagged_at"),
                      until(F.col("end") + hour).alias("resolved_at"), F.col("o.units_total").cast("double").alias("value"),
                      (F.col("o.s").cast("double") * SPIKE_FACTOR / F.col("o.n")).alias("threshold")))
    drops = (w.filter("units_total > 0").withColumn("next", F.lead("window_start").over(by_time))
             .withColumn("check", F.col("window_start") + hour + hour)
             .filter(F.col("check").between(F.lit(first), F.lit(last))
                     & (F.col("next").isNull() | (F.col("next") >= F.col("check"))))
             .select("customer_id", F.lit("usage_drop").alias("signal_type"), F.col("check").alias("flagged_at"),
                     until(F.col("next") + hour).alias("resolved_at"), F.lit(0.0).alias("value"), F.lit(1.0).alias("threshold")))
    return spikes.unionByName(drops)
