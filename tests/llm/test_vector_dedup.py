from __future__ import annotations

import numpy as np
import pytest

from meterworks.llm import vector_dedup
from meterworks.llm.vector_dedup import near_duplicate_vectors


def expected(rows, cosine=0.95):
    """Every pair compared, and groups by walking along the links."""
    usable = {i: np.array(v, float) for i, (k, v) in enumerate(rows)
              if k is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    alike = {i: [j for j in usable if j != i and usable[i] @ usable[j] >= cosine * np.linalg.norm(usable[i]) * np.linalg.norm(usable[j])]
             for i in usable}
    group = [k for k, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, others in alike.items():
            least = min([group[i], *(group[j] for j in others)])
            changed |= least != group[i]
            group[i] = least
    return sorted((repr((k, len(alike.get(i, [])), group[i], k == group[i])) for i, (k, _) in enumerate(rows)))


def got(spark, rows, kind="double"):
    table = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>").selectExpr("*", "'x' as id", "'x' as cell", "1 as root")
    return sorted(repr(tuple(r)) for r in near_duplicate_vectors(table).collect())


@pytest.mark.parametrize("cell, block", [(4096, 4096), (40, 16)])
def test_links_and_groups_equal_those_of_all_pairs(spark, monkeypatch, cell, block):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", cell)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block)
    rng = np.random.default_rng(5)
    points = rng.normal(size=(250, 6))
    points[50:120] = points[3] + rng.normal(size=(70, 6)) * 0.15      # a dense group
    points[120:140] = points[4]                                       # equal vectors
    points[140:150] = points[4] * np.arange(1, 11)[:, None]           # the same direction
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(250), points)]
    assert got(spark, rows) == expected(rows)


def test_unusable_vectors_repeated_rows_and_empty_tables(spark):
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
            (None, [1.0, 0.0]), (8, [1.0, 0.0]), (8, [1.0, 0.0]), (7, [1e-200, 0.0]), (9, [1e200, 0.0]), (10, [0.0, -1.0])]
    assert got(spark, rows) == sorted(map(repr, [
        (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 0, 4, True), (5, 0, 5, True), (6, 0, 6, True),
        (None, 0, None, True), (8, 3, 7, False), (8, 3, 7, False), (7, 3, 7, True), (9, 3, 7, False), (10, 0, 10, True)]))
    assert got(spark, []) == []


def test_most_links_of_long_vectors_without_clusters_are_found(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", 50)
    rng = np.random.default_rng(6)
    points = rng.normal(size=(1500, 64))
    points[750:] = points[:750] + rng.normal(size=(750, 64)) * 0.29   # cosines around 0.96
    rows = [(i, v) for i, v in enumerate(points.astype(np.float32).tolist())]
    unit = points.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    every = (unit @ unit.T >= 0.95).sum() - len(unit)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = near_duplicate_vectors(table).selectExpr("sum(n_links)").first()[0]
    assert every > 1000 and 0.99 * every <= found <= every
