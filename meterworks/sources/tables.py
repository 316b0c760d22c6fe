"""Typed scans of a folder of billing tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterworks.schemas import TABLES
from meterworks.session import use_utc


class TableFolder:
    """Reads ``<root>/<name>.parquet`` with the table's explicit schema.

    Every read is lazy, so Catalyst prunes columns and pushes filters into the scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str, *columns: str) -> DataFrame:
        df = self.spark.read.schema(TABLES[name]).parquet(self.path(name))
        return df.select(*columns) if columns else df

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.read(name)
        raise AttributeError(name)
