"""CSV field splitting and strict casts: hand-written cases and a property against Python's csv module."""

from __future__ import annotations

import csv

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.functions import casts
from tallyloom.functions.csv import csv_fields

CASES = [
    "a,b,c",
    ",7,North",
    "a,,b,",
    '"Dock 4, East",x',
    '"The ""Hub"" Terminal",y',
    '"ab"cd,e',
    'x"y,z',
    '"open to the end',
    ' "padded",b',
    '"",""',
    ",",
    '",',
    'a,"b,',
]


def split_all(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    return [list(r.f) for r in df.select("i", csv_fields(F.col("line")).alias("f")).orderBy("i").collect()]


def test_fields_match_python_csv(spark):
    got = split_all(spark, CASES)
    assert got == [next(csv.reader([line])) for line in CASES]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet='ab ,"é', max_size=12), min_size=1, max_size=8))
def test_fields_property(spark, pieces):
    line = ",".join(pieces)
    expected = next(csv.reader([line]), [""]) if line else [""]
    assert split_all(spark, [line]) == [expected]


def test_quoted_field_spans_lines(spark):
    assert split_all(spark, ['1,"Platform 3\nNorth",x']) == [["1", "Platform 3\nNorth", "x"]]


def cast_one(spark, fn, text):
    value, error = fn(F.lit(text))
    return tuple(spark.range(1).select(value.alias("v"), error.alias("e")).first())


def test_strict_casts(spark):
    ts = casts.utc_timestamp
    assert cast_one(spark, ts, "2026-01-05T08:00:00Z")[1] is False
    assert cast_one(spark, ts, "2026-01-05 08:00:00.123456")[1] is False
    # Spark alone would accept these; the guard rejects them.
    for bad in ["08:00:00", "2026", "05/01/2026 08:00", "2026-02-30 08:00:00"]:
        assert cast_one(spark, ts, bad) == (None, True), bad
    assert cast_one(spark, casts.long_value, "7.0") == (None, True)
    assert cast_one(spark, casts.long_value, "12abc") == (None, True)
    assert cast_one(spark, casts.long_value, "-12") == (-12, False)
    assert cast_one(spark, casts.double_value, "1.5d") == (None, True)
    assert cast_one(spark, casts.double_value, " ") == (None, True)
    assert cast_one(spark, casts.double_value, "") == (None, False)
    assert cast_one(spark, casts.money_value, "1,234.50") == (None, True)
    assert cast_one(spark, casts.money_value, "12.345") == (None, True)
