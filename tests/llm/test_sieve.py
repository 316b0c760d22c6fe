from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from meterworks.llm import substring_dedup
from meterworks.llm.sieve import Sieve


@pytest.mark.parametrize("bits, most", [(32, 0.005), (8, 0.05)])
def test_all_keys_pass_and_few_others(spark, bits, most):
    every = np.random.default_rng(3).integers(0, 1 << 64, 60_000, np.uint64)
    held = every[:20_000]
    sieve = Sieve(spark.createDataFrame(pa.table({"key": held.view(np.int64)})), "key", bits)
    assert sieve(held).all() and sieve(every[20_000:]).mean() < most
    assert not Sieve(spark.range(0), "id")(every).any() and len(sieve(held[:0])) == 0


def test_seeds_that_one_document_holds_are_not_joined(prose):
    passage = prose(60)
    texts = [" ".join(prose(200) + passage), " ".join(prose(300)), " ".join(passage + prose(200))]
    batch = pa.record_batch([pa.array([1, 2, 3]), pa.array(texts)], ["doc_id", "text"])
    first = pa.Table.from_batches(substring_dedup._first_seeds(iter([batch]))).to_pydict()
    shared = {s for s in first["seed"] if first["seed"].count(s) > 1}
    rows = pa.Table.from_batches(substring_dedup._recurring_seeds(lambda seed: np.isin(seed.view(np.int64), list(shared)))(iter([batch])))
    assert shared and set(rows["seed"].to_pylist()) == shared and set(rows["doc_id"].to_pylist()) == {1, 3}
