"""Shards of bounded size by extendible hashing.

A directory maps the leading bits of a document's hash to a shard. It begins with a single shard;
only shards over the byte limit are divided by another bit, so all others keep their documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm.scratch import Scratch

SHARD_BYTES = 32 << 20
BITS_PER_PASS = 8       # levels of the directory that one pass over the sizes decides
SPARE_BITS = 24         # that tell apart rows which are equal in everything


def shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """A shard for every document, such that no shard's texts exceed ``limit`` bytes.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. To write the shards, join the
    result on ``doc_id``, repartition by ``shard`` and write partitioned by it.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``shard`` (the hash bits that its
    documents share, as text; empty if one shard holds all), ``depth`` (their number) and
    ``shard_bytes``. A single text over the limit has a shard of its own. A null text has no bytes;
    rows without an id are placed by their text. Repeated rows may be divided between shards if
    they exceed the limit together. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    spare = 1 << SPARE_BITS
    place = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(-spare)).bitwiseOR(F.floor(F.rand(1) * spare))
    rows = scratch.keep(docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                                    place.alias("place")))
    placed, depth = None, 0
    while True:
        first, depth = depth, depth + BITS_PER_PASS
        cell = F.substring(F.lpad(F.bin("place"), 64, "0"), 1, depth)
        cells = rows.groupBy(cell.alias("cell")).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows"))
        # A cell belongs to the shallowest shard above it that keeps the limit.
        above = cells.select("cell", "bytes", "rows", F.explode(F.sequence(F.lit(first), F.lit(depth))).alias("depth"))
        above = scratch.keep(above.withColumn("shard", F.expr("substring(cell, 1, depth)")))
        sizes = above.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("rows"))
        fit = (F.col("shard_bytes") <= limit) | (F.col("rows") == 1) | F.lit(depth >= 64)
        directory = scratch.keep(above.drop("bytes", "rows").join(sizes.where(fit), "shard")
                                 .groupBy("cell").agg(F.min(F.struct("depth", "shard", "shard_bytes")).alias("s"))
                                 .select("cell", "s.*"))
        held = rows.withColumn("cell", cell).join(directory, "cell").select("doc_id", "n_bytes", "shard", "depth", "shard_bytes")
        placed = held if placed is None else placed.unionByName(held)
        over = above.select("cell").distinct().join(directory, "cell", "left_anti")
        if over.isEmpty():
            return placed
        rows = scratch.keep(rows.withColumn("cell", cell).join(over, "cell", "left_semi").drop("cell"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The documents table dealt into shards of at most 32 MiB of text."""
    return shards(spark.read.parquet(f"{tables}/documents.parquet"))
