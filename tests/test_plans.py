"""Physical plans: filters reach the scan, columns are pruned, aggregation is partial, Python stays out."""

from __future__ import annotations

from tallyloom.plans import sales


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_date_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(sales.read_sales_day(spark, sf001))
    assert "StringContains(file_path,/2025-12-01/)" in plan


def test_totals_aggregate_partially_and_prune_columns(spark, sf001):
    plan = plan_of(sales.daily_sales(spark, sf001))
    assert "partial_sum" in plan
    assert "line_id" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "Python" not in plan
