"""Anomaly thresholds on small built windows and invoices."""

from __future__ import annotations

from datetime import datetime, timedelta

from meterworks.operators import anomalies

AS_OF = datetime(2026, 6, 30, 18, 30)
H = datetime(2026, 6, 30, 17)


def windows(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, window_start timestamp, units_total bigint")


def test_spike_threshold_is_strict(spark):
    base = [("c", H - timedelta(hours=5), 10), ("c", H - timedelta(hours=3), 30)]
    assert anomalies.usage_spikes(windows(spark, base + [("c", H, 200)]), AS_OF).count() == 0
    got = anomalies.usage_spikes(windows(spark, base + [("c", H, 201)]), AS_OF).collect()
    assert [(r.value, r.threshold) for r in got] == [(201.0, 200.0)]


def test_spike_mean_window_bounds(spark):
    old = AS_OF - timedelta(days=30)
    rows = [("c", old.replace(minute=0), 1000),  # hour starts before the bound: outside
            ("c", old.replace(minute=0) + timedelta(hours=1), 10), ("c", H, 101)]
    got = anomalies.usage_spikes(windows(spark, rows), AS_OF).collect()
    assert [(r.value, r.threshold) for r in got] == [(101.0, 100.0)]


def test_drop_needs_usage_before_and_none_now(spark):
    rows = [("a", H - timedelta(hours=1), 5), ("b", H - timedelta(hours=1), 5), ("b", H, 1),
            ("c", H - timedelta(hours=1), 5), ("c", H, 0)]
    got = sorted(r.customer_id for r in anomalies.usage_drops(windows(spark, rows), AS_OF).collect())
    assert got == ["a", "c"]


def invoices(spark, totals):
    return spark.createDataFrame(
        [(f"i{n}", "c", datetime(2026, n + 1, 1), datetime(2026, n + 2, 1), "paid", t, datetime(2026, n + 2, 1))
         for n, t in enumerate(totals)],
        "id string, customer_id string, period_start timestamp, period_end timestamp, status string, "
        "total_minor bigint, created_at timestamp")


def test_invoice_spike_needs_positive_previous(spark):
    got = anomalies.invoice_spikes(invoices(spark, [0, 100, 300, 901])).collect()
    assert [(r.value, r.threshold) for r in got] == [(901.0, 900.0)]


def test_invoice_spike_earliest_wins(spark):
    got = anomalies.invoice_spikes(invoices(spark, [10, 31, 1, 100])).collect()
    assert [(r.period_start.month, r.value) for r in got] == [(2, 31.0)]


def test_open_flag_suppresses_and_stale_windows_emit_nothing(spark):
    w = windows(spark, [("a", H - timedelta(hours=1), 5), ("b", H - timedelta(hours=1), 5)])
    inv = invoices(spark, [])
    flags = spark.createDataFrame([("f1", "a", "usage_drop", 0.0, 1.0, datetime(2026, 1, 1), None)],
                                  "id string, customer_id string, signal_type string, value double, "
                                  "threshold double, flagged_at timestamp, resolved_at timestamp")
    got = anomalies.detect_anomalies(w, inv, flags, AS_OF - timedelta(minutes=10), AS_OF).collect()
    assert [(r.customer_id, r.signal_type, r.flagged_at) for r in got] == [("b", "usage_drop", AS_OF)]
    assert anomalies.detect_anomalies(w, inv, flags, AS_OF - timedelta(hours=3), AS_OF).count() == 0
    assert anomalies.detect_anomalies(w, inv, flags, None, AS_OF).count() == 0


def test_detect_rerun_adds_no_flag(spark, sf001):
    from meterworks.plans import anomaly as jobs
    from meterworks.sources.store import Store
    st = Store(spark)
    first = jobs.detect_anomalies(spark, sf001, store=st).count()
    jobs.detect_anomalies(spark, sf001, store=st)
    assert st.read("anomaly_flags").count() == first
