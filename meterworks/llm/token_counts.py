"""Token counts of documents through a cache of counts by content digest.

A count depends on the text and the tokenizer alone, so it is stored under both digests.
A run joins its documents to the stored counts, encodes each missing text once, however many
documents hold it, and appends the new counts for later runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm import tokens
from meterworks.llm.scratch import Scratch
from meterworks.llm.text import chunks

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"


def _counted(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.encoder(path)
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                n = len(chunk.offsets) - 1
                texts = batch.column(1).slice(chunk.first, n).to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, n), pa.array([len(x) for x in encode(texts)], pa.int64())],
                    ["content", "n_tokens"])
    return run


def _stored(spark: SparkSession, cache: str) -> DataFrame:
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def token_counts(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """Bytes and tokens of each document's whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is a
    tokenizer file that every executor can open, ``cache`` a folder on shared storage, which
    is made if it is missing and only ever appended to. One job at a time should write to it;
    if two do, equal counts are stored twice, and readers take either.

    Returns one row per input row: ``doc_id``, ``content`` (SHA-256 of the text), ``n_bytes``
    (UTF-8) and ``n_tokens`` (without added special tokens). A null text counts as an empty
    one, with no tokens; repeated rows and null ids are counted like any other row. An empty
    table gives an empty result.
    """
    spark, of = docs.sparkSession, tokens.version(tokenizer)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("content", F.sha2("text", 256))
    known = _stored(spark, cache).where(F.col("tokenizer") == of)
    misses = (texts.groupBy("content").agg(F.first("text").alias("text"))
              .join(known, "content", "left_anti").select("content", "text")
              .mapInArrow(_counted(tokenizer), "content string, n_tokens long"))
    misses.select("content", F.lit(of).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)

    counts = (_stored(spark, cache).where(F.col("tokenizer") == of)
              .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))
    counts = Scratch(spark, "token-counts").keep(counts)
    return (texts.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
            .join(counts, "content").select("doc_id", "content", "n_bytes", "n_tokens"))


def document_token_counts(spark: SparkSession, tables: str, cache: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Token counts of the documents table, and which documents exceed ``limit`` tokens.

    Without a ``cache`` folder the run begins with an empty one of its own.
    """
    counts = token_counts(spark.read.parquet(f"{tables}/documents.parquet"),
                          f"{tokens.default_folder()}/byte_bpe_50k.json",
                          cache or f"{Scratch(spark, 'token-cache').root}/counts")
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
