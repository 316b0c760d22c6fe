"""The job store: Parquet tables the jobs append to, one folder per commit.

Each write goes to ``<root>/<table>/commit=<key>``. Records that must never change, such
as invoices, payments, credits and audit entries, are appended: each run adds a commit of
its own with the rows that are not stored yet. Other tables take a key derived from the
input a job processed, so a retried job overwrites its own commit instead of appending
twice, and readers can leave out the commit being rewritten. There is one writer per table;
no concurrent-writer safety is claimed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.schemas import STORE_TABLES
from meterworks.session import store_root, use_utc


class Store:
    def __init__(self, spark: SparkSession, root: str | None = None):
        use_utc(spark)
        self.spark = spark
        self.root = (root or store_root(spark)).rstrip("/")

    # -- file system ---------------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _commits(self, name: str) -> list[str]:
        fs, p = self._fs_path(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            base = st.getPath().getName()
            if st.isDirectory() and base.startswith("commit="):
                done = fs.exists(self._fs_path(f"{st.getPath().toString()}/_SUCCESS")[1])
                if done:
                    out.append(base[len("commit="):])
        return sorted(out)

    def unfinished(self, first: str, last: str) -> list[str]:
        """Commits of runs that wrote their ``first`` table and stopped before their ``last``."""
        return sorted(set(self._commits(first)) - set(self._commits(last)))

    def has(self, name: str) -> bool:
        return bool(self._commits(name))

    # -- reads and writes ----------------------------------------------------------
    def read(self, name: str, exclude_commit: str | None = None, commit: str | None = None) -> DataFrame:
        """All committed rows of a table, or those of one commit, or an empty frame of its schema."""
        schema = STORE_TABLES[name]
        commits = [c for c in self._commits(name) if c != exclude_commit and commit in (None, c)]
        if not commits:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/{name}/commit={c}" for c in commits]
        df = (self.spark.read.option("basePath", f"{self.root}/{name}")
              .parquet(*paths))
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def write(self, name: str, df: DataFrame, commit: str,
              partition_by: tuple[str, ...] = ()) -> None:
        """Write one commit of a table, replacing an earlier attempt of the same commit."""
        schema = STORE_TABLES[name]
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        writer = out.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{name}/commit={commit}")

    def append(self, name: str, df: DataFrame, keys: list[str],
               partition_by: tuple[str, ...] = ()) -> None:
        """Add the rows whose ``keys`` are not stored yet; stored rows are never changed."""
        if self.has(name):
            stored = self.read(name).select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
            same = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
            df = df.join(stored, same, "left_anti")
        self.write(name, df, uuid.uuid4().hex, partition_by)

    def newest(self, name: str) -> DataFrame | None:
        """The rows of the last commit of a table whose commits are whole snapshots."""
        fs, p = self._fs_path(f"{self.root}/{name}")
        done = set(self._commits(name))
        if not done:
            return None
        last = max((st for st in fs.listStatus(p) if st.getPath().getName()[len("commit="):] in done),
                   key=lambda st: st.getModificationTime())
        return self.spark.read.schema(STORE_TABLES[name]).parquet(last.getPath().toString())

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Materialise an intermediate result and read it back, cutting its lineage.

        Later writes then see one fixed snapshot instead of re-running the plan
        against tables that have changed in the meantime.
        """
        path = f"{self.root}/_staging/{label}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    # -- partition-replaced tables -------------------------------------------------
    def read_partitioned(self, name: str) -> DataFrame:
        """A table kept as one folder whose partitions are replaced whole."""
        schema = STORE_TABLES[name]
        fs, p = self._fs_path(f"{self.root}/{name}")
        if not fs.exists(p):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def replace_partitions(self, name: str, df: DataFrame, by: str, label: str) -> None:
        """Replace the partitions of ``by`` present in ``df``; other partitions stay.

        The rows are staged first, so ``df`` may be derived from the table itself.
        """
        schema = STORE_TABLES[name]
        staged = self.stage(df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]),
                            label)
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(by).parquet(f"{self.root}/{name}"))
