from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from meterworks.llm import topk_search
from meterworks.llm.topk_search import top_k

KIND = "vec_id long, embedding array<float>"


def test_results_equal_a_full_scan_with_ties_and_odd_vectors(documents):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in np.float32(rng.integers(-3, 4, 8) / 4)]) for i in range(500)]
    odd = [(None, rows[0][1]), (600, None), (700, [math.nan] * 8), (701, [math.inf] * 8), (702, [None] * 8), rows[7]]
    got = {}
    for r in top_k(documents(rows + odd, KIND), F.col("vec_id") % 100 == 0).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in [*rows, rows[7]]]
    assert set(got) == {0, 100, 200, 300, 400}
    for q, found in got.items():
        scores = sorted((-sum(a * b for a, b in zip(whole[q][1], v)), i) for i, v in whole if i != q)[:10]
        assert sorted(found) == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]


def test_few_vectors(documents):
    query = F.col("vec_id") == 0
    assert top_k(documents([], KIND), query).collect() == []
    assert top_k(documents([(0, [1.0])], KIND), query).collect() == []
    assert [tuple(r) for r in top_k(documents([(0, [1.0]), (1, [-1.0])], KIND), query).collect()] == [(0, 1, 1, -1024 * 1024)]


def test_repeated_rows_count_each(documents):
    rows = [(0, [1.0]), (0, [1.0]), (1, [0.5]), (1, [0.5]), (2, [0.25])]
    got = top_k(documents(rows, KIND), F.col("vec_id") == 0, k=3, scale=4).collect()
    assert sorted(tuple(r) for r in got) == sorted(2 * [(0, 1, 0, 16), (0, 2, 1, 8), (0, 3, 1, 8)])


def test_many_blocks_find_what_a_full_scan_finds(documents, monkeypatch):
    monkeypatch.setattr(topk_search, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(topk_search, "BLOCK_QUERIES", 2)
    v = np.random.default_rng(5).integers(-9, 10, (400, 6))
    vectors = documents([(i, [float(x) for x in row]) for i, row in enumerate(v)], KIND)
    spark = vectors.sparkSession
    merged = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted(tuple(r) for r in top_k(vectors, F.col("vec_id") % 50 == 0, k=5, scale=1).collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
    want = []
    for q in range(0, 400, 50):
        scores = sorted((-int(v[q] @ v[i]), i) for i in range(400) if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert got == want
