"""Shared fixtures: one local Spark session, table folders, DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import Row, SparkSession

from meterworks.schemas import TABLES


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="meterworks-test-ckpt-")
    session = (SparkSession.builder.master("local[*]").appName("meterworks-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", ckpt)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


def duck(tables_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Row):
        return {k: _norm(x) for k, x in v.asDict(recursive=False).items()}
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    return v


def spark_rows(df) -> list[dict]:
    return [{k: _norm(x) for k, x in r.asDict(recursive=False).items()} for r in df.collect()]


def duck_rows(con, sql: str) -> list[dict]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [{k: _norm(x) for k, x in zip(names, row)} for row in cur.fetchall()]


def canon(rows: list[dict], columns: list[str] | None = None) -> list[str]:
    cols = columns or (sorted(rows[0]) if rows else [])
    return sorted(repr([(c, r.get(c)) for c in cols]) for r in rows)


def assert_same_rows(got: list[dict], want: list[dict], columns: list[str]) -> None:
    g, w = canon(got, columns), canon(want, columns)
    if g != w:
        missing = [x for x in w if x not in set(g)][:5]
        extra = [x for x in g if x not in set(w)][:5]
        raise AssertionError(f"{len(g)} rows vs {len(w)} expected\nmissing: {missing}\nextra: {extra}")
