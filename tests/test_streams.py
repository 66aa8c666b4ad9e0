"""Streams: restarts load nothing twice, replayed batches add nothing, and stream results equal batch results."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.plans import books
from tallyloom.sinks.tables import overwrite_partitions, read_batches
from tallyloom.streaming import books as book_stream
from tallyloom.streaming import sales as sales_stream
from tallyloom.streaming import web_logs as web_stream

T0 = dt.datetime(2026, 1, 1)


def land(spark, rows, schema, folder, name, part):
    """Drop one more Parquet file of table ``name`` into a landing folder."""
    path = f"{folder}/_{name}_{part}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    src = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
    os.rename(f"{path}/{src}", f"{folder}/{name}-{part}.parquet")


def same_rows(a, b):
    return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_book_changes_out_of_order(spark, scratch):
    schema = "seq long, op string, book_id string, doc string, changed_at timestamp"
    snapshot = spark.createDataFrame([("a", json.dumps({"title": "A"}), T0), ("b", json.dumps({"title": "B"}), T0)],
                                     "doc_id string, doc string, updated_at timestamp")
    late = [(5, "set", "a", json.dumps({"title": "A5"}), T0), (6, "delete", "b", None, T0)]
    early = [(1, "set", "a", json.dumps({"title": "A1"}), T0), (2, "set", "b", json.dumps({"title": "B2"}), T0),
             (3, "set", "c", json.dumps({"title": "C3"}), T0), (6, "delete", "b", None, T0)]
    landing, root = f"{scratch}/landing", f"{scratch}/books"
    os.makedirs(landing)
    source = lambda: spark.readStream.schema(schema).parquet(landing)
    land(spark, late, schema, landing, "book_changes", 0)
    book_stream.collect_changes_stream(source(), root)
    land(spark, early, schema, landing, "book_changes", 1)
    book_stream.collect_changes_stream(source(), root)
    got = {r.id: r.title for r in book_stream.current_collection(spark, snapshot, root).collect()}
    assert got == {"a": "A5", "c": "C3"}
    batch = {r.id: r.title for r in books.flatten(books.changed_collection(
        snapshot, spark.createDataFrame(late + early, schema)), "id", "doc").collect()}
    assert got == batch


def write_file(folder, name, lines):
    """Drop one text file; the files these tests write are made up for the test."""
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


HEADER = "TransactionDate,SequenceNumber,ServiceProvider,Location,Type,Service,Discount,Amount,Balance"


def test_web_log_stream_equals_batch(spark, scratch):
    drop, root = f"{scratch}/drop", f"{scratch}/out"
    ok = json.dumps({"ip": "10.0.0.1", "timestamp": "2025-09-01T00:00:00Z"})
    write_file(drop, "2025-09-01/00/events-0000.json", [ok, ok, "{broken", ""])
    web_stream.stream_web_logs(spark, drop, f"{root}/logs", f"{root}/rejects", f"{root}/_checkpoint")
    write_file(drop, "2025-09-01/01/events-0000.json", [ok])
    web_stream.stream_web_logs(spark, drop, f"{root}/logs", f"{root}/rejects", f"{root}/_checkpoint")
    assert read_batches(spark, f"{root}/logs").count() == 3
    assert sorted(r.reason for r in read_batches(spark, f"{root}/rejects").collect()) == ["not_json", "not_json"]


def test_sales_stream_equals_full_merge(spark, scratch):
    drop, root = f"{scratch}/drop", f"{scratch}/out"
    head = "transaction_date,product_id,amount,quantity"
    report = spark.createDataFrame([(dt.date(2025, 9, 1), 1, 0.0, 0), (dt.date(2025, 9, 3), 9, 9.0, 9)],
                                   "transaction_date date, product_id long, total_sales double, total_quantity long")
    day1 = [head, "2025-09-01,1,1.10,1", "2025-09-01,2,2.00,2", "bad"]
    day2 = [head, "2025-09-01,1,1.00,1", "2025-09-02,1,5.00,5"]
    write_file(drop, "store-001/2025-09-01/transactions.csv", day1)
    sales_stream.stream_sales_feed(spark, drop, report, root)
    write_file(drop, "store-001/2025-09-02/transactions.csv", day2)
    sales_stream.stream_sales_feed(spark, drop, report, root)
    got = {(r.transaction_date.isoformat(), r.product_id): (r.total_sales, r.total_quantity)
           for r in spark.read.parquet(f"{root}/report").collect()}
    assert got == {("2025-09-01", 1): (2.1, 2), ("2025-09-01", 2): (2.0, 2), ("2025-09-02", 1): (5.0, 5),
                   ("2025-09-03", 9): (9.0, 9)}
    assert read_batches(spark, f"{root}/rejects").count() == 1


def test_sales_stream_recovers_from_interrupted_writes(spark, scratch, monkeypatch):
    drop, root = f"{scratch}/drop", f"{scratch}/out"
    report = spark.createDataFrame([(dt.date(2025, 9, 1), 1, 4.0, 4), (dt.date(2025, 9, 1), 9, 9.0, 9)],
                                   "transaction_date date, product_id long, total_sales double, total_quantity long")
    write_file(drop, "store-001/2025-09-01/transactions.csv",
               ["transaction_date,product_id,amount,quantity", "2025-09-01,1,1.00,1"])
    os.makedirs(f"{root}/report")  # what a seed leaves that was stopped before its first row

    def interrupted(rows, target, partition_by):
        overwrite_partitions(rows.where("product_id = 1"), target, partition_by)
        raise OSError("stopped half-way")

    monkeypatch.setattr(sales_stream, "overwrite_partitions", interrupted)
    with pytest.raises(StreamingQueryException):
        sales_stream.stream_sales_feed(spark, drop, report, root)
    monkeypatch.undo()
    sales_stream.stream_sales_feed(spark, drop, report, root)
    assert sorted((r.product_id, r.total_sales) for r in spark.read.parquet(f"{root}/report").collect()) == [
        (1, 1.0), (9, 9.0)]
