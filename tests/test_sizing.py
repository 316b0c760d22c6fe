"""The distinct request id estimate stays within 5 % of the exact count."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterworks.plans.billing import approx_distinct_request_ids
from meterworks.sources.tables import TableFolder
from tests.conftest import data_root


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_estimate_within_five_percent(spark, dataset):
    tables = str(data_root() / dataset)
    est = approx_distinct_request_ids(spark, tables)
    exact = (TableFolder(spark, tables).usage_events
             .groupBy("customer_id", F.trunc(F.to_date("timestamp"), "month").alias("month"))
             .agg(F.countDistinct("request_id").alias("exact")))
    j = exact.join(est, ["customer_id", "month"], "full_outer").collect()
    assert j and all(r.exact is not None and r.request_ids is not None for r in j)
    assert all(abs(r.request_ids - r.exact) <= 0.05 * r.exact for r in j)
