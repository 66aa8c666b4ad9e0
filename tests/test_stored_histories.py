"""Jobs that keep stored tables current: pieces of a log, late messages, quarantines read again, two stores compared."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyloom.plans import books
from tests.compare import canon
from tests.conftest import write_tables

LINES = "line_id long, file_name string, line_no int, line string"
HEADER = "TransactionDate,SequenceNumber,ServiceProvider,Location,Type,Service,Discount,Amount,Balance"


def _files(spark, folder, **files):
    rows = [(None, f"{name}.csv", n, line) for name, lines in files.items() for n, line in enumerate([HEADER, *lines], 1)]
    return write_tables(spark, folder, {"fare_txn_lines": (rows, LINES)})


def test_history_is_the_same_in_pieces(spark, sf0001, scratch):
    whole = books.book_history(spark, sf0001).collect()
    changes = spark.read.parquet(f"{sf0001}/book_changes.parquet")
    low, high = changes.selectExpr("percentile(seq, 0.3)", "percentile(seq, 0.7)").first()
    books.start_history(spark.read.parquet(f"{sf0001}/book_docs.parquet"), scratch)
    books.extend_history(changes.where(F.col("seq") <= low), scratch, 1)
    for _ in range(2):  # a repeated piece changes nothing
        books.extend_history(changes.where(F.col("seq") <= high), scratch, 2)  # the first piece is delivered again
    books.extend_history(changes.where(F.col("seq") > high), scratch, 3)
    assert canon(books.read_history(spark, scratch, 3).collect()) == canon(whole)
    held = {r["id"] for r in whole if r["to_seq"] is None}
    assert held == {r["id"] for r in books.apply_book_changes(spark, sf0001).collect()}
