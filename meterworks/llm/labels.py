"""Training on a bounded sample of labelled documents, and scoring of all documents."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.llm.text import Chunk, chunks
from meterworks.session import use_small_batches


class TextModel(Protocol):
    def scores(self, chunk: Chunk) -> np.ndarray:
        """One probability for each text of the chunk."""


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``. Null ids have none."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts and 0/1 labels of about ``rows`` labelled documents, or of all if there are fewer.

    The choice depends on a hash of the ids alone. Rows without an id, or with another label,
    are left out; of contradicting labels for one id the larger counts. The bounded list of
    chosen ids is broadcast, so the texts are not shuffled.
    """
    given = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
             .where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label")))
    share = min(1.0, rows / max(1, given.count()))
    chosen = given.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.join(F.broadcast(chosen), "doc_id").select("text", "label")


def learnt(training: DataFrame, fit: Callable[[pa.Array, np.ndarray], TextModel]) -> TextModel:
    """The model that ``fit`` makes, in one task, of the training rows' texts and labels."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        model = fit(pa.concat_arrays([pa.array([], pa.large_string()), *[b.column(0).cast(pa.large_string()) for b in rows]]),
                    np.concatenate([np.zeros(0, np.int32), *[b.column(1).to_numpy() for b in rows]]))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    rows = training.select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
    one = rows.repartition(1).mapInArrow(learn, "model binary").first()
    return pickle.loads(one["model"]) if one else fit(pa.array([], pa.large_string()), np.zeros(0, int))


def with_score(docs: DataFrame, model: TextModel, text: str) -> DataFrame:
    """``docs`` with the model's ``score`` of each whole text."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.scores(c) for c in chunks(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    use_small_batches(docs.sparkSession)
    return docs.withColumn("score", score(F.col(text)))
