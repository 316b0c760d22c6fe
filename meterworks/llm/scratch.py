"""Tables that a job writes between its steps, on storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from meterworks.session import checkpoint_dir, use_small_batches


class Scratch:
    """A folder of this run's own under the session's checkpoint folder.

    A written table cuts the lineage: when an executor is lost, later steps read the table
    again instead of repeating the steps before it. It also has a known size, by which Spark
    chooses between broadcast and shuffled joins.
    """

    def __init__(self, spark: SparkSession, job: str):
        use_small_batches(spark)
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
        self._written = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the written table."""
        self._written += 1
        path = f"{self.root}/{self._written}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        table._scratch_path = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that this run wrote and no later step reads."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            path = getattr(table, "_scratch_path", None)
            if path and path.startswith(self.root):
                p = jvm.org.apache.hadoop.fs.Path(path)
                p.getFileSystem(conf).delete(p, True)
