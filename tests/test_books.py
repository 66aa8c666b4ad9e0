"""Book documents: flattening, change logs, keyed replace and delete, counted ids and title order."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tallyloom.operators.changes import MissingKeys, lookup_keys
from tallyloom.operators.numbering import number_rows
from tallyloom.plans import books
from tests.conftest import write_tables

DOCS = "doc_id string, doc string, updated_at timestamp"
CHANGES = "seq long, op string, book_id string, doc string, changed_at timestamp"
T0 = dt.datetime(2026, 1, 1)


def doc(**fields):
    return json.dumps(fields)


@pytest.fixture
def shelf(spark, scratch):
    docs = [
        ("a", doc(title="apple", author="", imageUrl=None, id="zzz"), T0),
        ("b", doc(title="Zebra", author="Ann"), T0 + dt.timedelta(hours=1)),
        ("c", doc(title="", author=None, imageUrl="x.png"), T0),
        ("d", doc(author="No Title"), T0 - dt.timedelta(hours=1)),
    ]
    changes = [
        (1, "set", "b", doc(title="Zebra 2"), T0),
        (2, "delete", "b", None, T0),
        (3, "set", "b", doc(title="Zebra 3"), T0),
        (3, "set", "b", doc(title="Zebra 3"), T0),      # repeated delivery
        (4, "set", "e", doc(title="new"), T0),
        (5, "delete", "e", None, T0),
        (6, "delete", "nope", None, T0),
        (7, "set", "a", doc(title="apple"), T0),
    ]
    return write_tables(spark, scratch, {"book_docs": (docs, DOCS), "book_changes": (changes, CHANGES),
                                         "book_uploads": ([(1, "x.png", "image/png", "a", T0, b"1"),
                                                           (2, "y.png", None, "q", T0, b"2"),
                                                           (3, "z.png", None, None, T0, b"3")],
                                                          "upload_id long, filename string, content_type string, "
                                                          "book_id string, uploaded_at timestamp, content binary")})


def test_flatten_keeps_empty_and_ignores_stray_id(spark, shelf):
    rows = {r.id: r for r in books.read_book_docs(spark, shelf).collect()}
    assert rows["a"].author == "" and rows["a"].imageUrl is None and rows["a"].title == "apple"
    assert rows["d"].title is None


def test_change_log_last_seq_wins(spark, shelf):
    rows = {r.id: r for r in books.apply_book_changes(spark, shelf).collect()}
    assert set(rows) == {"a", "b", "c", "d"}
    assert rows["b"].title == "Zebra 3" and rows["b"].author is None   # a set replaces the whole record
    assert rows["a"].author is None


def test_replace_and_delete(spark, shelf):
    replaced = {r.id: r.title for r in books.replace_books(spark, shelf).collect()}
    assert replaced == {"a": "apple", "b": "Zebra 3", "c": "", "d": None, "e": "new"}
    kept = {r.id for r in books.delete_books(spark, shelf).collect()}
    assert kept == {"a", "c", "d"}


def test_list_sorted_by_code_point(spark, shelf):
    rows = books.book_list_sorted(spark, shelf).collect()
    assert [(r.position, r.id) for r in rows] == [(1, "c"), (2, "b"), (3, "a")]


def test_catalog_defaults(spark, shelf):
    rows = books.book_catalog(spark, shelf).collect()
    assert [(r.id, r.author_shown, r.cover) for r in rows] == [
        ("c", "Unknown", "x.png"), ("b", "Unknown", "no-cover.png"), ("a", "Unknown", "no-cover.png")]


def test_lookup_flags_misses(spark, shelf):
    got = {(r.book_id, r.found, r.title) for r in books.lookup_books(spark, shelf).collect()}
    assert got == {("a", True, "apple"), ("q", False, None)}


def test_ids_count_from_high_water_mark(spark, shelf):
    got = {r.doc_id: r.new_id for r in books.insert_books_with_ids(spark, shelf, start=10).collect()}
    assert got == {"d": "11", "a": "12", "c": "13", "b": "14"}


def test_number_rows_matches_sorted_positions(spark):
    df = spark.range(0, 5000, numPartitions=7).select(((F.col("id") * 7919) % 1000).alias("k"), "id")
    numbered = number_rows(df.repartition(5), [F.col("k").desc(), F.col("id").asc()], out="pos", start=3)
    got = [(r.k, r.id) for r in numbered.orderBy("pos").collect()]
    assert got == sorted(((r.k, r.id) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert numbered.agg(F.min("pos"), F.max("pos")).first() == (4, 5003)


def test_lookup_can_fail_on_missing_keys(spark):
    rows = spark.createDataFrame([("a", "t")], "book_id string, title string")
    keys = spark.createDataFrame([("a",), ("zz",)], "book_id string")
    assert sorted((r.book_id, r.found) for r in lookup_keys(rows, keys, "book_id").collect()) == [("a", True), ("zz", False)]
    with pytest.raises(MissingKeys):
        lookup_keys(rows, keys, "book_id", on_missing="error")
