"""Streams equal their batch jobs, whatever the file split, and after a restart."""

from __future__ import annotations

import hmac
import json
import os
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from meterworks.plans import settings as S
from meterworks.schemas import TABLES
from meterworks.sources.store import Store
from meterworks.sources.tables import TableFolder
from meterworks.streaming import jobs
from tests.conftest import data_root


def split_table(src: str, parts: int, sort_by: str | None = None) -> list[str]:
    """Write a table as ``parts`` files of a fresh folder, in arrival order."""
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by(sort_by)
    out = tempfile.mkdtemp(prefix="meterworks-stream-src-")
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        p = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), p)
        paths.append(p)
    return paths


def staged_source(paths: list[str], upto: int) -> str:
    """A folder that holds the first ``upto`` files, growing as the test adds more."""
    folder = os.path.dirname(paths[0]) + "-live"
    os.makedirs(folder, exist_ok=True)
    for p in paths[:upto]:
        dst = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(dst):
            os.link(p, dst)
    return folder


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_streams_follow_seq_when_files_arrive_backwards(spark, dataset):
    tables = str(data_root() / dataset)

    def backwards(name):
        return staged_source(split_table(os.path.join(tables, f"{name}.parquet"), 3, sort_by=[("seq", "descending")]), 3)
    cols = ["request_id", "batch_id", "customer_id", "units", "timestamp", "status"]
    got = jobs.stream_ingest_events(spark, tables, store=Store(spark), source=backwards("event_batches"), max_files=1)
    assert rows(got, cols) == rows(jobs.stream_ingest_events(spark, tables, store=Store(spark)), cols)
    paid = jobs.stream_payments(spark, tables, store=Store(spark), source=backwards("payment_log"), max_files=1)
    cols = ["invoice_id", "status"]
    assert rows(paid, cols) == rows(jobs.stream_payments(spark, tables, store=Store(spark)), cols)


def test_a_notice_that_arrives_late_takes_its_delivery_over(spark, tmp_path):
    """Made-up notices: one delivery first pays the second invoice, then an earlier row names the first."""
    tables = str(data_root() / "sf0.001")
    one, two = (r.id for r in TableFolder(spark, tables).invoices.filter("status = 'issued'").orderBy("id").limit(2).collect())
    st = Store(spark)
    for seq, invoice in ((9, two), (4, one)):
        body = json.dumps({"delivery_id": "d-1", "invoice_id": invoice}).encode()
        signature = hmac.new(S.PAYMENT_SECRET, body, "sha256").hexdigest()
        values = {"seq": seq, "body": body, "signature": signature, "received_at": datetime(2026, 7, 1)}
        log = spark.createDataFrame([tuple(values[f.name] for f in TABLES["payment_log"])], TABLES["payment_log"])
        log.write.mode("append").parquet(str(tmp_path / "log"))
        got = jobs.stream_payments(spark, tables, store=st, source=str(tmp_path / "log"))
        status = dict(rows(got, ["invoice_id", "status"]))
        assert (status[one], status[two]) == (("paid", "issued") if invoice == one else ("issued", "paid"))


def test_stream_payments_replay_safe(spark):
    tables = str(data_root() / "odd")
    paths = split_table(os.path.join(tables, "payment_log.parquet"), 3, sort_by="seq")
    st = Store(spark)
    ckpt = os.path.join(st.root, "_checkpoints", "payments-test")
    jobs.stream_payments(spark, tables, store=st, source=staged_source(paths, 2), checkpoint=ckpt,
                         max_files=1)
    got = jobs.stream_payments(spark, tables, store=st, source=staged_source(paths, 3),
                               checkpoint=ckpt, max_files=1)
    whole = jobs.stream_payments(spark, tables, store=Store(spark))
    assert rows(got, ["invoice_id", "status"]) == rows(whole, ["invoice_id", "status"])
    assert st.read("webhook_deliveries").groupBy("delivery_id").count().filter("count > 1").count() == 0
