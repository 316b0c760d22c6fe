"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "spark.meterworks.store"
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(master: str | None = None, app_name: str = "meterworks",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured for these jobs: UTC, adaptive execution, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Streams remember every event id; this keeps that state on disk, not in memory.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All day, hour and month boundaries in this library are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_small_batches(spark: SparkSession) -> None:
    """Tasks hand texts to Python a few MB at a time, however long they are, unless the session sets a size."""
    if spark.conf.get(BATCH_CONF, None) is None:
        spark.conf.set(BATCH_CONF, "4m")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster this must be set (``spark.checkpoint.dir``); only a local-mode
    session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        opt = sc._jsc.sc().getCheckpointDir()
        found = opt.get() if opt.isDefined() else None
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        found = tempfile.mkdtemp(prefix="meterworks-ckpt-")
        sc.setCheckpointDir(found)
    return found


def store_root(spark: SparkSession) -> str:
    """Root folder of the job store.

    ``spark.meterworks.store`` names a long-lived store; without it each call gets a
    fresh store under the shared checkpoint folder, so a report run starts from the
    input tables alone.
    """
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root
    return os.path.join(checkpoint_dir(spark), "meterworks-store", uuid.uuid4().hex)


def materialize(df, label: str = "stage"):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan once and keeps
    the columnar format, so later branches read the result instead of recomputing it.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "meterworks-stage", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)
