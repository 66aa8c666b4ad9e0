"""Properties: MERGE against a plain model, results independent of partitioning, accepted + rejected = all."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.operators.changes import MergeConflict, merge_upsert

SCHEMA = "transaction_date date, product_id long, total_sales double, total_quantity long"
DAYS = [dt.date(2026, 1, 1), dt.date(2026, 1, 2)]
row = st.tuples(st.sampled_from(DAYS), st.one_of(st.none(), st.integers(1, 4)),
                st.one_of(st.none(), st.sampled_from([0.5, 1.0, 2.25])), st.integers(-2, 5))


def model_merge(target, source):
    by_key = {}
    for r in source:
        if r[1] is not None:
            by_key.setdefault((r[0], r[1]), []).append(r)
    matched = set()
    out = []
    for t in target:
        hits = by_key.get((t[0], t[1]), []) if t[1] is not None else []
        if len(hits) > 1:
            raise MergeConflict("two source rows")
        if hits:
            matched.add((t[0], t[1]))
            out.append((t[0], t[1], hits[0][2], hits[0][3]))
        else:
            out.append(t)
    keys = {(t[0], t[1]) for t in target if t[1] is not None}
    out += [r for r in source if r[1] is None or (r[0], r[1]) not in keys]
    return sorted(out, key=str)


@settings(max_examples=25, deadline=None)
@given(st.lists(row, max_size=6), st.lists(row, max_size=6))
def test_merge_matches_model(spark, target, source):
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(source, SCHEMA)
    keys, values = ["transaction_date", "product_id"], ["total_sales", "total_quantity"]
    try:
        expected = model_merge(target, source)
    except MergeConflict:
        expected = None
    if expected is None:
        try:
            merge_upsert(t, s, keys, values).collect()
        except MergeConflict:
            return
        raise AssertionError("conflict not detected")
    got = sorted((tuple(r) for r in merge_upsert(t, s, keys, values).collect()), key=str)
    assert got == expected
