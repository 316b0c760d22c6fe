"""Graduated tier rating, plan choice and invoice generation on small built inputs."""

from __future__ import annotations

import json
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F


def plans_df(spark, plans: dict[str, list]):
    rows = [(pid, pid, datetime(2024, 1, 1), json.dumps([{"up_to": u, "unit_price_minor": p} for u, p in tiers]))
            for pid, tiers in plans.items()]
    return spark.createDataFrame(rows, "id string, name string, effective_from timestamp, tiers string")


def loop_rate(tiers, total):
    """Straight restatement of the pricing loop, for comparison."""
    out, prev, used = [], 0, 0
    for i, (up_to, price) in enumerate(tiers):
        if up_to is None:
            n = max(total - used, 0)
        else:
            cap = max(up_to - prev, 0)
            n = min(cap, max(total - used, 0))
        if n > 0:
            out.append((i, n, n * price))
        if up_to is None:
            break
        used += max(up_to - prev, 0)
        prev = up_to
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_monthly_invoice_rerun_adds_nothing(spark, dataset):
    from meterworks.plans import billing
    from meterworks.sources.store import Store
    from tests.conftest import data_root
    tables = str(data_root() / dataset)
    st = Store(spark)
    first = sorted(map(str, billing.generate_monthly_invoices(spark, tables, store=st).collect()))
    second = sorted(map(str, billing.generate_monthly_invoices(spark, tables, store=st).collect()))
    assert first == second
    stored = st.read("invoices")
    assert stored.count() == len(first)
    assert stored.groupBy("customer_id", "period_start").count().filter("count > 1").count() == 0
    lines = st.read("invoice_line_items")
    assert lines.join(stored, lines.invoice_id == stored.id, "left_anti").count() == 0
    totals = (lines.groupBy("invoice_id").agg(F.sum("total_minor").alias("t"))
              .join(stored, F.col("invoice_id") == stored.id).filter(F.col("t") != F.col("total_minor")))
    assert totals.count() == 0


def test_keyset_pages_cover_every_row_once(spark):
    from meterworks.operators.reports import list_customers
    rows = [(f"c{i:03d}", f"n{i}", f"e{i}", datetime(2026, 1, 1 + i % 5)) for i in range(23)]
    cust = spark.createDataFrame(rows, "id string, name string, email string, created_at timestamp")
    seen, after = [], None
    while True:
        page = list_customers(cust, limit=5, after=after).orderBy("rank").collect()
        if not page:
            break
        assert all(p.total == 23 for p in page)
        seen += [p.id for p in page]
        after = (page[-1].created_at, page[-1].id)
    assert sorted(seen) == sorted(r[0] for r in rows) and len(seen) == len(set(seen))
    want = [r[0] for r in sorted(rows, key=lambda r: (r[3], r[0]), reverse=True)]
    assert seen == want
