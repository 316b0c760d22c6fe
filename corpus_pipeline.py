"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack.

Each stage is a function ``(spark, docs, tables)`` that returns a DataFrame. All but the last return
the columns of the documents table, so that stages can be left out or run on their own; ``run``
writes every stage's result and hands the written table to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm import tokens
from meterworks.llm.decontaminate import benchmark_hits, word_list
from meterworks.llm.labels import labelled_sample
from meterworks.llm.near_dedup import near_duplicates
from meterworks.llm.packing import pack
from meterworks.llm.scratch import Scratch
from meterworks.llm.substring_dedup import repeated_passages, without_passages
from meterworks.llm.toxicity import SAMPLE_ROWS, toxicity_scores

TOXIC_FROM = 0.3
LEAST_ITEM_WORDS = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents whose toxicity score reaches ``TOXIC_FROM``.

    Null texts are scored as empty ones; repeated rows share their fate. All columns stay as they are.
    """
    training = labelled_sample(docs, spark.read.parquet(f"{tables}/labels.parquet"), "toxic", SAMPLE_ROWS)
    scored = toxicity_scores(docs.withColumnRenamed("score", "_own_score"), training)
    clean = scored.where(F.col("score") < TOXIC_FROM).drop("score")
    return clean.withColumnRenamed("_own_score", "score").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows that repeat both id and text count as one; documents without an id all stay.
    """
    scratch = Scratch(spark, "kept-documents")
    groups = scratch.keep(near_duplicates(docs))
    dropped = scratch.keep(groups.where("not kept").select("doc_id").distinct())
    again = scratch.keep(groups.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    single = docs.join(dropped.unionByName(again), "doc_id", "left_anti")
    repeated = docs.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(repeated).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut out passages that an earlier document holds; texts that this leaves without words go."""
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    found = Scratch(spark, "repeated-passages").keep(repeated_passages(docs).select("doc_id", "start", "end"))
    marked = docs.withColumn("_had_words", has_words)
    return without_passages(marked, found).where(has_words | ~F.col("_had_words")).drop("_had_words")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that hold ten words in a row of a benchmark item, or a shorter item whole.

    Items of fewer than ``LEAST_ITEM_WORDS`` words also occur in ordinary text and are ignored here.
    """
    items = spark.read.parquet(f"{tables}/benchmark.parquet")
    hits = benchmark_hits(docs, items.where(F.size(word_list(F.col("text"))) >= LEAST_ITEM_WORDS))
    found = Scratch(spark, "contaminated").keep(hits.where("n_hit > 0").select("doc_id").distinct())
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048."""
    return pack(docs, f"{tokens.default_folder()}/byte_bpe_50k.json")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = scratch.keep(stage(spark, docs, tables))
    return STAGES[-1][1](spark, docs, tables)
