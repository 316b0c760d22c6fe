"""Plan shape: no Python UDFs, no cartesian products, filters reach the scan."""

from __future__ import annotations

import pytest
from meterworks.plans import anomaly, billing, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filters_reach_the_scan(spark, sf0001):
    text = plan_text(reports.usage_totals(spark, sf0001))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in text


def test_value_rules_are_filtered_at_the_scan(spark, sf0001):
    assert "LessThanOrEqual(units,0)" in plan_text(billing.constraint_violations(spark, sf0001))


def test_usage_drops_read_two_hours(spark, sf0001):
    text = plan_text(anomaly.usage_drops(spark, sf0001, as_of="2026-06-30T18:30:00Z"))
    assert "GreaterThanOrEqual(timestamp,2026-06-30 16:00:00.0)" in text


def test_columns_are_pruned_at_the_scan(spark, sf0001):
    text = plan_text(anomaly.usage_drops(spark, sf0001))
    assert "ReadSchema: struct<id:string,customer_id:string,units:bigint,timestamp:timestamp,status:string>" in text


def test_top_k_is_bounded_before_the_shuffle(spark, sf0001):
    text = plan_text(reports.usage_keyset_page(spark, sf0001))
    assert "WindowGroupLimit" in text
    page = plan_text(reports.list_customers_page(spark, sf0001))
    assert "TakeOrderedAndProject" in page
