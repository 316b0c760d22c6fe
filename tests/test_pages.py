"""Paging through whole lists, single pages, and records of one tenant."""

from __future__ import annotations

import datetime as dt

import pytest

from meterworks.operators.reports import list_page, list_pages
from meterworks.plans import reports
from meterworks.session import materialize
from tests.conftest import data_root


def test_entries_of_one_instant_are_on_one_page_each(spark):
    at = dt.datetime(2026, 3, 1)
    rows = [("customers", f"c{i:03}", at, None) for i in range(137)] + [("credits", str(i), at, i) for i in range(95, 125)]
    entries = spark.createDataFrame(rows, "list string, item_id string, sorted_at timestamp, number long").repartition(7)
    got = {(r.list, r.page, r["rank"]): (r.item_id, r.has_next) for r in list_pages(entries, 10, materialize).collect()}
    want = {}
    for name in ("customers", "credits"):
        own = sorted((r for r in rows if r[0] == name), key=lambda r: (r[3] or 0, r[1]), reverse=True)
        want |= {(name, i // 10 + 1, i % 10 + 1): (r[1], (i // 10 + 1) * 10 <= len(own)) for i, r in enumerate(own)}
    assert got == want


@pytest.mark.parametrize("name", ["customers", "invoices", "credits", "anomalies"])
def test_single_pages_follow_one_another(spark, name):
    tables = str(data_root() / "odd")
    every = reports.operator_list_pages(spark, tables, 40).where(f"list = '{name}'").orderBy("page", "rank").collect()
    after = None
    for page in range(1, 4):
        got = reports.operator_list_page(spark, tables, name, after, 40).orderBy("rank").collect()
        assert [(r["rank"], r.item_id, r.has_next) for r in got] == [(r["rank"], r.item_id, r.has_next) for r in every if r.page == page]
        if not got:
            break
        after = (got[-1].sorted_at, got[-1].item_id)


def test_a_tenant_finds_its_own_records_only(spark):
    tables = str(data_root() / "sf0.01")
    own = reports.tenant_scope(spark, tables).collect()
    assert {r.kind for r in own} == {"event", "invoice", "line"}
    for kind in ("event", "invoice", "line"):
        one = next(r for r in own if r.kind == kind)
        assert reports.tenant_scope(spark, tables, record_id=one.id).collect() == [one]
    other = spark.read.parquet(f"{tables}/invoices.parquet").where(f"id not in ({', '.join(repr(r.id) for r in own if r.kind == 'invoice')})").first()
    assert not reports.tenant_scope(spark, tables, record_id=other.id).collect()
    assert not reports.tenant_scope(spark, tables, email="nobody@example.com").collect()
    assert not reports.invoice_lines_of(spark, tables, "no such invoice").collect()
