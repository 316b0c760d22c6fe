from __future__ import annotations

import pyarrow as pa

from meterworks.llm.scratch import Scratch


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 40, 1, 1).selectExpr("repeat(cast(id % 10 as string), 1000000) as text")
    found = Scratch(spark, "batches").keep(texts.mapInArrow(sizes, "size long")).toPandas()["size"]
    assert found.sum() >= 40_000_000 and found.max() < 8_000_000
