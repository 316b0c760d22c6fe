"""Packing of tokenised documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.llm import tokens
from meterworks.llm.packing_plan import Slots, plan
from meterworks.llm.scratch import Scratch
from meterworks.llm.text import chunks

PIECES = ("doc_id long, piece int, start long, length int, ids binary, ids_crc32 long, "
          "part int, nth long")


def _pieces(tokenizer: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = tokens.encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                n = len(chunk.offsets) - 1
                texts = [x or "" for x in batch.column(1).slice(chunk.first, n).to_pylist()]
                row, piece, start, length, ids, nth = [], [], [], [], [], []
                for i, x in enumerate(encode(texts)):
                    x = np.append(x, end_id).astype("<u4")
                    cuts = [0, *range(len(x) % capacity or capacity, len(x) + 1, capacity)]
                    for k, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
                        row.append(i)
                        piece.append(k)
                        start.append(lo)
                        length.append(hi - lo)
                        ids.append(x[lo:hi].tobytes())
                        nth.append(seen[hi - lo])
                        seen[hi - lo] += 1
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(chunk.first, n).take(pa.array(row, pa.int64())),
                    pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int32()),
                    pa.array(ids, pa.binary()), pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                    pa.array([part] * len(row), pa.int32()), pa.array(nth, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids", "ids_crc32", "part", "nth"])
    return run


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """A place in a training sequence for every token of every document.

    ``docs`` needs a bigint ``doc_id`` and a ``text``; other columns are ignored. A document is
    its token ids and then ``end_id``. Only a document longer than ``capacity`` is cut, into
    pieces of that length, of which the first may be shorter. Sequences are filled from offset 0
    without gaps.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (the document's ids before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``ids_crc32``, ``sequence_id`` and
    ``offset``. A null or empty text is the end id alone. Repeated rows and rows without a doc_id
    are packed like any other. An empty table gives an empty result.

    The driver sees only how many pieces there are of each length.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    pieces = scratch.keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                          .mapInArrow(_pieces(tokenizer, capacity, end_id), PIECES))
    counts = scratch.keep(pieces.groupBy("length", "part").agg(F.count("*").alias("pieces")))
    histogram = {r["length"]: r["pieces"] for r in
                 counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    slots = Slots(plan(histogram, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = slots.place(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    # Pieces are numbered within their length: those of earlier partitions come first.
    earlier = (Window.partitionBy("length").orderBy("part")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = scratch.keep(counts.select("length", "part", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before")))
    return (pieces.join(before, ["length", "part"])
            .withColumn("place", place("length", F.col("before") + F.col("nth")))
            .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids",
                    "ids_crc32", "place.sequence_id", "place.offset"))


def document_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """The documents table packed into sequences of 2048 tokens; checksums stand for the ids."""
    return pack(spark.read.parquet(f"{tables}/documents.parquet"),
                f"{tokens.default_folder()}/byte_bpe_50k.json").drop("ids")
