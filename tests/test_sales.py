"""Sales feed: validation rules, daily totals, report merge semantics and the rerunnable daily job."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tallyloom.operators.changes import MergeConflict, merge_summary, merge_upsert
from tallyloom.plans import sales
from tests.conftest import write_tables

LINES = "line_id long, file_path string, line_no int, line string"
REPORT = "transaction_date date, product_id long, total_sales double, total_quantity long"
D1, D2 = dt.date(2025, 9, 1), dt.date(2025, 9, 2)


def feed_rows():
    # Feed lines, including the broken ones, are made up for the test.
    f1 = "store-001/2025-09-01/transactions.csv"
    f2 = "store-002/2025-09-02/transactions.csv"
    lines = [
        (f1, "transaction_date,product_id,amount,quantity"),
        (f1, "2025-09-01,5,10.50,2"),
        (f1, "2025-09-01,5,10.50,2"),          # sent twice in a row: both count
        (f1, "2025-09-01, 7 ,-3.25,-1"),       # a return, padded product id
        (f1, ""),                              # blank line: not a record
        (f1, '2025-09-01,8,"1,234.50",1'),     # thousands separator
        (f1, "09/01/2025,8,1.00,1"),           # US date
        (f1, "2025-09-01,P-9,1.00,1"),         # prefixed product id
        (f1, "2025-09-01,9,1.00"),             # three fields
        (f1, "2025-09-01,9,,"),                # empty amount and quantity
        (f1, "2025-09-01,9,1.5,x"),            # bad quantity
        (f2, "transaction_date,product_id,amount,quantity"),
        (f2, "2025-09-01,5,1.00,1"),           # late row from the previous day
        (f2, "2025-09-02,5,2.00,3"),
    ]
    out, counters = [], {}
    for i, (path, line) in enumerate(lines):
        counters[path] = counters.get(path, 0) + 1
        out.append((i, path, counters[path], line))
    return out


@pytest.fixture
def feed(spark, scratch):
    report = [(D1, 5, 99.0, 9), (D1, 6, 1.0, 1), (D1, None, 3.0, 3), (D2, 7, 2.0, 2)]
    return write_tables(spark, scratch, {"sales_feed_lines": (feed_rows(), LINES), "sales_report": (report, REPORT)})


def test_rejects_first_failing_rule(spark, feed):
    got = {(r.line, r.reason) for r in sales.sales_feed_rejects(spark, feed).collect()}
    assert got == {('2025-09-01,8,"1,234.50",1', "amount"), ("09/01/2025,8,1.00,1", "transaction_date"),
                   ("2025-09-01,P-9,1.00,1", "product_id"), ("2025-09-01,9,1.00", "field_count"),
                   ("2025-09-01,9,1.5,x", "quantity")}


def test_valid_plus_rejected_is_all_records(spark, feed):
    valid = sales.daily_sales(spark, feed)
    n_valid = sum(1 for _ in sales.split_valid(sales.sales_records(spark.read.parquet(f"{feed}/sales_feed_lines.parquet")))[0].collect())
    n_rejected = sales.sales_feed_rejects(spark, feed).count()
    assert n_valid + n_rejected == 11
    assert valid.count() > 0


def test_read_sales_day(spark, feed):
    rows = sales.read_sales_day(spark, feed, D2).collect()
    assert {(r.store, r.transaction_date, r.product_id, r.amount) for r in rows} == {
        ("store-002", D1, 5, decimal.Decimal("1.00")), ("store-002", D2, 5, decimal.Decimal("2.00"))}


def test_daily_totals(spark, feed):
    got = {(r.transaction_date, r.product_id): (r.total_sales, r.total_quantity)
           for r in sales.daily_sales(spark, feed).collect()}
    assert got == {(D1, 5): (22.0, 5), (D1, 7): (-3.25, -1), (D1, 9): (None, None), (D2, 5): (2.0, 3)}


def test_late_rows(spark, feed):
    rows = sales.sales_late_rows(spark, feed).collect()
    assert [(r.transaction_date, r.folder_date, r.days_late) for r in rows] == [(D1, D2, 1)]


def test_merge_semantics(spark):
    d = dt.date(2026, 1, 1)
    target = spark.createDataFrame([(d, 1, 10.0, 1), (d, 2, 20.0, 2), (d, None, 5.0, 5)], REPORT)
    source = spark.createDataFrame([(d, 2, None, 5), (d, 3, 30.0, 3), (d, None, 6.0, 6)], REPORT)
    keys, values = ["transaction_date", "product_id"], ["total_sales", "total_quantity"]
    merged = merge_upsert(target, source, keys, values)
    assert sorted(merged.collect(), key=str) == sorted(
        [(d, 1, 10.0, 1), (d, 2, None, 5), (d, 3, 30.0, 3), (d, None, 5.0, 5), (d, None, 6.0, 6)], key=str)
    summary = merge_summary(target, source, keys, values, by="transaction_date").first()
    assert (summary.n_updated, summary.n_inserted, summary.n_kept) == (1, 2, 2)


def test_merge_twice_equals_once(spark):
    d = dt.date(2026, 1, 1)
    keys, values = ["transaction_date", "product_id"], ["total_sales", "total_quantity"]
    target = spark.createDataFrame([(d, 1, 10.0, 1), (d, 1, 11.0, 1), (d, 2, 20.0, 2)], REPORT)
    source = spark.createDataFrame([(d, 1, 7.0, 7), (d, 4, 4.0, 4)], REPORT)
    once = merge_upsert(target, source, keys, values)
    twice = merge_upsert(once, source, keys, values)
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)


def test_merge_rejects_two_source_rows_for_one_target(spark):
    d = dt.date(2026, 1, 1)
    target = spark.createDataFrame([(d, 1, 10.0, 1)], REPORT)
    source = spark.createDataFrame([(d, 1, 1.0, 1), (d, 1, 2.0, 2)], REPORT)
    with pytest.raises(MergeConflict):
        merge_upsert(target, source, ["transaction_date", "product_id"], ["total_sales", "total_quantity"]).collect()


def test_daily_job_rerun_changes_nothing(spark, feed, scratch):
    lines = spark.read.parquet(f"{feed}/sales_feed_lines.parquet")
    report = spark.read.parquet(f"{feed}/sales_report.parquet")
    root = f"{scratch}/job"
    first = sales.run_daily_sales_job(lines, report, [D1], root).collect()
    again = sales.run_daily_sales_job(lines, report, [D1], root).collect()
    assert sorted(first, key=str) == sorted(again, key=str)
    got = {(r.transaction_date, r.product_id): (r.total_sales, r.total_quantity) for r in first}
    assert got[(D1, 5)] == (21.0, 4)      # folder 2025-09-01 only: the late row is in the next folder
    assert got[(D1, 6)] == (1.0, 1)       # untouched report row stays
    assert got[(D2, 7)] == (2.0, 2)
    raw = spark.read.parquet(f"{root}/raw")
    assert raw.where(F.col("run_date") == D1).count() == 4


def test_approximate_aggregates_are_close(spark, sf001):
    exact = {r.transaction_date: r.n for r in sales.split_valid(sales.sales_records(
        spark.read.parquet(f"{sf001}/sales_feed_lines.parquet")))[0]
        .groupBy("transaction_date").agg(F.countDistinct("product_id").alias("n")).collect()}
    approx = {r.transaction_date: r.distinct_products for r in sales.approx_daily_distinct_products(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
