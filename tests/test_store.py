"""Later runs of the jobs on one store keep what earlier runs recorded."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterworks.plans import billing
from meterworks.sources.store import Store
from meterworks.sources.tables import TableFolder
from meterworks.streaming import jobs as streams


@pytest.fixture
def tables(spark, sf0001, tmp_path):
    """A copy of the tables, of which a test can replace some."""
    folder = tmp_path / "tables"
    folder.mkdir()
    for file in Path(sf0001).glob("*.parquet"):
        shutil.copyfile(file, folder / file.name)
    return folder


def replace(rows, folder, name):
    """Put an Arrow table in the place of one of the tables."""
    pq.write_table(rows, folder / f"{name}.parquet")


def kept(st, name):
    return set(map(str, st.read(name).collect()))


def test_issued_invoices_stay_when_usage_arrives_later(spark, tables):
    st = Store(spark)
    first = set(map(str, billing.generate_monthly_invoices(spark, str(tables), store=st).collect()))
    stored = kept(st, "invoices"), kept(st, "invoice_line_items")
    usage = TableFolder(spark, str(tables)).usage_events
    more = usage.unionByName(usage.withColumn("id", F.concat(F.lit("more-"), "id"))
                             .withColumn("request_id", F.concat(F.lit("more-"), "request_id")))
    replace(more.toArrow(), tables, "usage_events")
    assert set(map(str, billing.generate_monthly_invoices(spark, str(tables), store=st).collect())) == first
    assert (kept(st, "invoices"), kept(st, "invoice_line_items")) == stored


def test_a_second_payment_source_keeps_the_deliveries(spark, sf0001, tmp_path):
    st = Store(spark)
    streams.stream_payments(spark, sf0001, store=st)
    stored = kept(st, "webhook_deliveries"), kept(st, "invoice_status_changes")
    assert stored[0]
    os.makedirs(tmp_path / "other")
    shutil.copy(f"{sf0001}/payment_log.parquet", tmp_path / "other" / "again.parquet")
    streams.stream_payments(spark, sf0001, store=st, source=str(tmp_path / "other"), checkpoint=str(tmp_path / "checkpoint"))
    assert (kept(st, "webhook_deliveries"), kept(st, "invoice_status_changes")) == stored
