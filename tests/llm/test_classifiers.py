"""Both text classifiers on made-up texts whose label depends on a few words."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from meterworks.llm.quality import quality_scores
from meterworks.llm.text import chunks
from meterworks.llm.toxicity import Model, toxicity_scores


def sentences(rng, marks, n):
    plain = "the river runs along a quiet valley and people walk there in spring with their friends".split()
    return [" ".join(w for w in rng.choices(plain, k=30)) + " " + " ".join(rng.choices(marks, k=4)) for _ in range(n)]


@pytest.mark.parametrize("scores", [toxicity_scores, quality_scores])
def test_held_out_texts_are_told_apart(spark, documents, scores):
    rng = random.Random(2)
    yes, no = ["grumblefit", "snarkwad", "blightface"], ["meadow", "harvest", "lantern"]
    training = spark.createDataFrame([(t, 1) for t in sentences(rng, yes, 150)] + [(t, 0) for t in sentences(rng, no, 150)],
                                     "text string, label int")
    held = [(i, t) for i, t in enumerate(sentences(rng, yes, 40) + sentences(rng, no, 40))]
    odd = [(None, held[0][1]), (90, None), (91, ""), (92, "word " * 50_000), (0, held[0][1])]
    rows = scores(documents(held + odd), training).collect()
    assert len(rows) == len(held) + len(odd) and all(0 <= r.score <= 1 for r in rows)
    by_id = {r.doc_id: r.score for r in rows}
    right = sum((by_id[i] >= 0.3) == (i < 40) for i in range(80))
    assert right >= 76
    assert by_id[90] == by_id[91] and by_id[None] == by_id[0]
    assert scores(documents([]), training).collect() == []


@pytest.mark.parametrize("scores", [toxicity_scores, quality_scores])
def test_without_labels_all_scores_are_equal(spark, documents, scores):
    none = spark.createDataFrame([], "text string, label int")
    assert len({r.score for r in scores(documents([(1, "a"), (2, "b c")]), none).collect()}) == 1


def test_scoring_a_batch_takes_little_memory():
    model, texts = Model(np.zeros(0, np.uint64), np.zeros(0), 0.0), pa.array(["made up words " * 300] * 1000)
    tracemalloc.start()
    scores = [s for c in chunks(texts) for s in model.scores(c)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scores == [0.5] * 1000 and peak < 48e6, peak
