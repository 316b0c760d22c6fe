"""Quality scores from a factorisation machine over words, structure and size.

Hashed words, statistics of a text's structure and its length are the features. Each has a
weight and a short vector; two features that occur together add the product of their vectors.
All pairs are summed in linear time, as half the square of the sum less the sum of squares.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm.labels import fold, labelled_sample, learnt, with_score
from meterworks.llm.text import Chunk, chunks, shingles, words

WORD_BITS = 15            # hashed words: 2 ** WORD_BITS features
STEPS_PER_STATISTIC = 24  # intervals into which each statistic is divided
FACTORS = 8
SAMPLE_ROWS = 6000        # labelled documents to learn from, at most about this many
STEPS, BATCH, RATE, PENALTY = 600, 128, 0.05, 1e-5

_KINDS = np.zeros((6, 256), bool)
_KINDS[0, ord("A"):ord("Z") + 1] = True
_KINDS[1, ord("0"):ord("9") + 1] = True
_KINDS[2, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True  # punctuation
_KINDS[3, [ord(c) for c in ".,"]] = True
_KINDS[4, ord("\n")] = True
_KINDS[5, [*range(9, 14), 32]] = True
STATISTICS = len(_KINDS) + 5
FEATURES = (1 << WORD_BITS) + STATISTICS * STEPS_PER_STATISTIC


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds, which cover all values."""
    total = np.zeros((len(bounds) - 1, *values.shape[1:]))
    filled = bounds[1:] > bounds[:-1]
    if filled.any():
        total[filled] = np.add.reduceat(values, bounds[:-1][filled], axis=0, dtype=np.float64)
    return total


def features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of the chunk as features, each text's first word, and each text's statistics.

    Shares of a text (capitals, digits, punctuation, line ends, white space, repeated words and
    distinct words) and the logarithms of its length are cut into intervals, one feature each.
    """
    w = words(chunk)
    size = np.diff(chunk.offsets)
    n_words = np.diff(w.bounds)
    shares = [_sums(kind[chunk.data], chunk.offsets) / np.maximum(size, 1) for kind in _KINDS]
    again = np.zeros(len(w.hash), bool)
    again[1:] = (w.hash[1:] == w.hash[:-1]) & (w.doc[1:] == w.doc[:-1])
    pairs = shingles(w, 2)
    order = np.lexsort((pairs, w.doc))
    new = np.ones(len(order), bool)
    new[1:] = (pairs[order][1:] != pairs[order][:-1]) | (w.doc[order][1:] != w.doc[order][:-1])
    shares.append(_sums(again, w.bounds) / np.maximum(n_words, 1))
    shares.append(_sums(new, w.bounds) / np.maximum(n_words, 1))
    logs = [np.log2(1 + size) / 24, np.log2(1 + n_words) / 24, np.minimum(size / np.maximum(n_words, 1), 32) / 32]
    steps = np.stack([*(np.sqrt(s) for s in shares), *logs], axis=1) * (STEPS_PER_STATISTIC - 1)
    steps = np.clip(np.rint(steps), 0, STEPS_PER_STATISTIC - 1).astype(np.int64)
    steps += (1 << WORD_BITS) + np.arange(STATISTICS) * STEPS_PER_STATISTIC
    return (w.hash >> np.uint64(64 - WORD_BITS)).astype(np.int64), w.bounds, steps


class Machine:
    """Bias, weights and vectors; words count with their share of the text, statistics with 1."""

    def __init__(self, bias: float, weights: np.ndarray, vectors: np.ndarray):
        self.bias, self.weights, self.vectors = bias, weights, vectors

    def sums(self, word: np.ndarray, bounds: np.ndarray, steps: np.ndarray):
        """Per text: the weighted sum, the sum of vectors and the sum of their squares."""
        share = 1 / np.maximum(np.diff(bounds), 1)
        v = self.vectors[word]
        linear = _sums(self.weights[word], bounds) * share + self.weights[steps].sum(axis=1)
        total = _sums(v, bounds) * share[:, None] + self.vectors[steps].sum(axis=1)
        squares = _sums((v ** 2).sum(axis=1), bounds) * share ** 2 + (self.vectors[steps] ** 2).sum(axis=(1, 2))
        return linear, total, squares

    def scores(self, chunk: Chunk) -> np.ndarray:
        linear, total, squares = self.sums(*features(chunk))
        odds = self.bias + linear + ((total ** 2).sum(axis=1) - squares) / 2
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(texts: pa.Array, good: np.ndarray) -> Machine:
    """Learn from texts and 0/1 labels by gradient steps on small batches, both classes alike."""
    chance = np.random.default_rng(7)
    m = Machine(0.0, np.zeros(FEATURES), chance.normal(0, 0.05, (FEATURES, FACTORS)))
    if not (0 < good.sum() < len(good)):
        share = (good.sum() + 0.5) / (len(good) + 1)
        return Machine(float(np.log(share / (1 - share))), m.weights, m.vectors * 0)
    rows = []
    for chunk in chunks(texts):
        word, bounds, steps = features(chunk)
        rows += [(word[a:b], s) for a, b, s in zip(bounds, bounds[1:], steps)]
    importance = np.where(good == 1, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    pace_w, pace_v = np.full(FEATURES, 1e-6), np.full(FEATURES, 1e-6)
    n_batches = -(-len(rows) // BATCH)
    for _ in range(-(-STEPS // n_batches)):
        for batch in np.array_split(chance.permutation(len(rows)), n_batches):
            word = np.concatenate([rows[i][0] for i in batch])
            count = np.array([len(rows[i][0]) for i in batch])
            steps = np.stack([rows[i][1] for i in batch])
            linear, total, squares = m.sums(word, np.concatenate([[0], np.cumsum(count)]), steps)
            odds = m.bias + linear + ((total ** 2).sum(axis=1) - squares) / 2
            error = importance[batch] * (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - good[batch]) / len(batch)
            # One entry per feature that occurs: its text and its value there.
            text = np.concatenate([np.repeat(np.arange(len(batch)), count), np.repeat(np.arange(len(batch)), STATISTICS)])
            value = np.concatenate([np.repeat(1 / np.maximum(count, 1), count), np.ones(steps.size)])
            used, at = np.unique(np.concatenate([word, steps.ravel()]), return_inverse=True)
            pull = error[text] * value
            slope_w = np.bincount(at, pull, len(used)) + PENALTY * m.weights[used]
            own = np.bincount(at, pull * value, len(used))[:, None] * m.vectors[used]
            slope_v = np.stack([np.bincount(at, pull * total[text, k], len(used)) for k in range(FACTORS)], axis=1) - own
            slope_v += PENALTY * m.vectors[used]
            pace_w[used] += slope_w ** 2
            pace_v[used] += (slope_v ** 2).mean(axis=1)
            m.weights[used] -= RATE * slope_w / np.sqrt(pace_w[used])
            m.vectors[used] -= RATE / 2 * slope_v / np.sqrt(pace_v[used])[:, None]
            m.bias -= RATE * error.sum()
    return m


def quality_scores(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1, higher when the text is likelier to be good.

    ``training`` holds ``text`` and ``label`` (1 good, 0 poor) and must fit into one task; its size
    is bounded where it is drawn. Only the text counts. A null text is scored as an empty one, by
    its length alone. All columns of ``docs`` stay, except that one called ``score`` is replaced;
    repeated rows get equal scores. Without training rows of both classes every score is the
    smoothed share of good rows. An empty table gives an empty result.
    """
    return with_score(docs, learnt(training, fit), text)


def document_quality(spark: SparkSession, tables: str, threshold: float = 0.3,
                     sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Quality of the documents table, learnt from four of five folds of its labels."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    scored = quality_scores(docs, labelled_sample(docs, labels.where(~held_out), "quality", sample_rows))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
