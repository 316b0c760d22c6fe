"""Toxicity scores from character n-grams, scaled by naive Bayes log-count ratios.

A feature is a run of characters that occurs in the text. Its value is the log ratio of the
shares of toxic and of clean training documents that hold it, and a logistic regression weighs
the values. Evidence anywhere in a long text counts as much as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm.labels import fold, labelled_sample, learnt, with_score
from meterworks.llm.text import Chunk, chunks, mix, multipliers

SIZES = (4, 5)            # characters in a run
MIN_DOCUMENTS = 4         # that hold a run, in one class
FEATURES = 3000           # most telling runs that the model keeps
SAMPLE_ROWS = 6000         # labelled documents to learn from, at most about this many
PENALTY, STEPS, RATE = 1e-4, 300, 0.05
_SIEVE_BITS = 20


def _runs(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of each run of ``size`` characters, A-Z lower-cased.

    White space of any kind and length counts as given, and a text's ends count as a space.
    """
    first = (chunk.data & 0xC0) != 0x80
    doc = np.repeat(np.arange(len(chunk.offsets) - 1), np.diff(chunk.offsets))[first]
    codes = np.frombuffer(chunk.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes).astype(np.uint64)
    edges = np.flatnonzero(np.diff(doc, prepend=-1, append=-1))
    starts, ends = edges[:-1], edges[1:]
    where = np.concatenate([ends, starts])  # at a border, the space that ends a text comes first
    codes, doc = np.insert(codes, where, 32), np.insert(doc, where, np.concatenate([doc[ends - 1], doc[starts]]))
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for j, m in enumerate(multipliers(size, 301)):
        total += codes[j:j + n] * m
    inside = doc[:n] == doc[size - 1:]
    return doc[:n][inside], mix(total[inside])


class Model:
    """Runs of characters and what each adds to the log-odds of toxicity."""

    def __init__(self, runs: np.ndarray, weights: np.ndarray, bias: float):
        self.runs, self.weights, self.bias = runs, weights, bias
        self.sieve = np.zeros(1 << _SIEVE_BITS, bool)
        self.sieve[runs >> np.uint64(64 - _SIEVE_BITS)] = True

    def found(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Which texts hold which features, each pair once."""
        pairs = []
        for size in SIZES:
            doc, run = _runs(chunk, size)
            maybe = self.sieve[run >> np.uint64(64 - _SIEVE_BITS)]
            doc, run = doc[maybe], run[maybe]
            at = np.minimum(np.searchsorted(self.runs, run), max(len(self.runs) - 1, 0))
            hit = self.runs[at] == run if len(self.runs) else np.zeros(0, bool)
            pairs.append(doc[hit] * len(self.runs) + at[hit])
        return np.divmod(np.unique(np.concatenate(pairs)), max(len(self.runs), 1))

    def scores(self, chunk: Chunk) -> np.ndarray:
        doc, feature = self.found(chunk)
        odds = self.bias + np.bincount(doc, self.weights[feature], len(chunk.offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _frequent(pieces: Iterator[Chunk]) -> np.ndarray:
    """Runs that at least ``MIN_DOCUMENTS`` of the texts hold, counted piece by piece."""
    runs, counts = np.zeros(0, np.uint64), np.zeros(0, np.int32)
    for piece in pieces:
        held = [np.unique(one) for size in SIZES for doc, run in [_runs(piece, size)]
                for one in np.split(run, np.flatnonzero(np.diff(doc)) + 1)]
        new, n = np.unique(np.concatenate(held), return_counts=True)
        every = np.union1d(runs, new)
        total = np.zeros(len(every), np.int32)
        total[np.searchsorted(every, runs)] += counts
        total[np.searchsorted(every, new)] += n.astype(np.int32)
        runs, counts = every, total
    return runs[counts >= MIN_DOCUMENTS]


def fit(texts: pa.Array, toxic: np.ndarray) -> Model:
    """Learn from texts and 0/1 labels. Without both classes, every score is the class's share.

    Texts are read in pieces, and only the runs that the model keeps are held with their documents.
    """
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    prior = float(np.log(share / (1 - share)))
    yes, no = np.flatnonzero(toxic == 1), np.flatnonzero(toxic == 0)
    if not len(yes) or not len(no):
        return Model(np.zeros(0, np.uint64), np.zeros(0), prior)
    runs = np.union1d(*[_frequent(chunks(texts.take(pa.array(rows)))) for rows in (yes, no)])

    def occurrences(model: Model) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for c in chunks(texts):
            doc, feature = model.found(c)
            yield doc + c.first, feature

    candidates, counts = Model(runs, np.zeros(len(runs)), 0), np.zeros((2, len(runs)), np.int64)
    for doc, feature in occurrences(candidates):
        for k in (0, 1):
            counts[1 - k] += np.bincount(feature[toxic[doc] == k], minlength=len(runs))
    shares = [(c + 0.5) / (len(rows) + 1) for c, rows in zip(counts, (yes, no))]
    ratio = np.log(shares[0] / shares[1])
    best = np.sort(np.argsort(-np.abs(shares[0] - shares[1]) * np.abs(ratio), kind="stable")[:FEATURES])
    runs, ratio = runs[best], ratio[best]
    doc, feature = map(np.concatenate, zip(*occurrences(Model(runs, ratio, 0))))
    value = ratio[feature]

    # Logistic regression with momentum; both classes weigh the same, however rare one is.
    weights, bias, n = np.zeros(len(best)), 0.0, len(toxic)
    importance = np.where(toxic == 1, 0.5 / len(yes), 0.5 / len(no))
    speed, drift = np.zeros(len(best)), 0.0
    for _ in range(STEPS):
        odds = bias + np.bincount(doc, weights[feature] * value, n)
        error = importance * (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic)
        speed = 0.9 * speed - RATE * (np.bincount(feature, error[doc] * value, len(best)) + PENALTY * weights)
        drift = 0.9 * drift - RATE * error.sum()
        weights, bias = weights + speed, bias + drift
    return Model(runs, weights * ratio, bias)


def toxicity_scores(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1, higher when the text is likelier to be toxic.

    ``training`` holds ``text`` and ``label`` (1 toxic, 0 clean) and must fit into one task; its
    size is bounded where it is drawn. Only the text counts. A null text is scored as an empty
    one, which holds no runs, so its score rests on the bias. All columns of ``docs`` stay,
    except that one called ``score`` is replaced; repeated rows get equal scores. Without training
    rows of both classes every score is the smoothed share of toxic rows. An empty table gives an
    empty result.
    """
    return with_score(docs, learnt(training, fit), text)


def document_toxicity(spark: SparkSession, tables: str, threshold: float = 0.3,
                      sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Toxicity of the documents table, learnt from three of four folds of its labels."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    scored = toxicity_scores(docs, labelled_sample(docs, labels.where(~held_out), "toxic", sample_rows))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
