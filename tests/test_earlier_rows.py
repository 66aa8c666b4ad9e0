"""Jobs that look at earlier rows of a key, against plain Python; busy keys lie in several parts."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tallyloom.operators.changes import MissingKeys
from tallyloom.plans import books, sales
from tests.brute import sales_record
from tests.conftest import write_tables


def _replay(known, changes):
    """Outcomes by ``seq``, one change after another."""
    known, found = set(known), {}
    for seq, op, book in sorted(set(changes)):
        found[seq] = {"set": ("created", "replaced"), "delete": ("missing", "deleted")}[op][book in known]
        known = known | {book} if op == "set" else known - {book}
    return found


def test_change_outcomes_equal_a_replay(spark, sf001):
    docs, changes = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("book_docs", "book_changes"))
    want = _replay([r["doc_id"] for r in docs.collect()], [(r["seq"], r["op"], r["book_id"]) for r in changes.collect()])
    assert {r["seq"]: r["outcome"] for r in books.book_change_outcomes(spark, sf001).collect()} == want


def test_missing_books_stop_the_replay_on_request(spark, scratch):
    docs = ([("b1", "{}", dt.datetime(2026, 1, 1))], "doc_id string, doc string, updated_at timestamp")
    log = [(1, "delete", "b1", None), (2, "delete", "b1", None)]
    folder = write_tables(spark, scratch, {"book_docs": docs, "book_changes": (log, "seq long, op string, book_id string, doc string")})
    store = f"{scratch}/store"
    spark.range(3).write.parquet(store)
    with pytest.raises(MissingKeys, match="change 2"):
        books.book_change_outcomes(spark, folder, store, on_missing="error")
    assert spark.read.parquet(store).count() == 3
    assert {r["outcome"] for r in books.book_change_outcomes(spark, folder, store).collect()} == {"deleted", "missing"}
    assert spark.read.parquet(store).count() == 0


def test_trend_equals_a_loop_over_days(spark, sf001):
    amounts = defaultdict(list)
    for r in spark.read.parquet(f"{sf001}/sales_feed_lines.parquet").where("line_no > 1 and trim(line) <> ''").collect():
        reason, record = sales_record(r["line"])
        if reason is None:
            amounts[record[1], record[0]].append(record[2] and Decimal(record[2]))

    def total(product, day, first, last):
        known = [a for n in range(first, last + 1) for a in amounts.get((product, day - dt.timedelta(days=n)), []) if a is not None]
        return float(sum(known)) if known else None

    want = {(day, product): (total(product, day, 0, 0), total(product, day, 0, 6), total(product, day, 7, 13))
            for product, day in amounts}
    found = {(r[0], r[1]): tuple(r)[2:] for r in sales.product_sales_trend(spark, sf001).collect()}
    assert found == want


def test_huge_quantities_fail_no_total(spark):
    day = dt.date(2026, 1, 1)
    rows = [(day, 1, Decimal(2), 2 ** 63 - 1), (day, 1, Decimal(3), 1), (day, 2, None, 4)]
    raw = spark.createDataFrame(rows, "transaction_date date, product_id long, amount decimal(18,2), quantity long")
    assert sorted(tuple(r)[1:] for r in sales.daily_totals(raw).collect()) == [(1, 5.0, None), (2, None, 4)]
    assert [(r["product_id"], r["exact_quantity"]) for r in sales.oversized_totals(raw).collect()] == [(1, 2 ** 63)]


def test_migrated_books_keep_their_uploads(spark, sf001, scratch):
    docs = sorted(spark.read.parquet(f"{sf001}/book_docs.parquet").collect(), key=lambda r: (r["updated_at"], r["doc_id"]))
    uploads = spark.read.parquet(f"{sf001}/book_uploads.parquet").collect()
    found = books.migrate_book_store(spark, sf001, scratch + "/store", "key").orderBy("position").collect()
    assert [r["old_id"] for r in found] == [r["doc_id"] for r in docs]
    new = {r["old_id"]: r["new_id"] for r in found}
    assert len(set(new.values()) | set(new)) == 2 * len(docs)
    moved = {r["upload_id"]: r["book_id"] for r in spark.read.parquet(scratch + "/store/uploads").collect()}
    assert moved == {r["upload_id"]: new.get(r["book_id"], r["book_id"]) for r in uploads}
    assert all(r["n_uploads"] == sum(u["book_id"] == r["old_id"] for u in uploads) for r in found)
    again = books.migrate_book_store(spark, sf001, scratch + "/again", "key", order="author").collect()
    assert all(r["new_id"] == new[r["old_id"]] for r in again) and 0 < len(again) < len(found)
