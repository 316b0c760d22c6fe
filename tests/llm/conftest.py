"""Small document tables built by the tests; all texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

#: Columns that a caller's table may have and that the operators use inside.
CLASHING = ("id", "row", "words", "root", "bucket", "place", "seed", "length", "shard", "content")


@pytest.fixture(scope="session")
def documents(spark):
    def build(rows, kind="doc_id long, text string"):
        return spark.createDataFrame(rows, kind).withColumns({c: F.lit("x") for c in CLASHING})
    return build


@pytest.fixture
def prose():
    """Random words that practically never repeat in a row."""
    rng = random.Random(11)

    def write(n):
        return ["".join(rng.choices("abcdefghijklmnoé", k=rng.randint(3, 9))) for _ in range(n)]
    return write
