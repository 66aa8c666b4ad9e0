"""Jobs without reference SQL against plain-Python readings of the same rules over whole tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import Decimal

import pandas as pd

from tallyloom.plans import  sales, uploads
from tests import brute


def key(row):
    return tuple((v is None, str(v)) for v in row)


def fare_table(folder):
    lines = pd.read_parquet(f"{folder}/fare_txn_lines.parquet").drop_duplicates(["file_name", "line_no"])
    return lines.sort_values(["file_name", "line_no"])


def test_sales_validation_and_totals(spark, sf001):
    feed = pd.read_parquet(f"{sf001}/sales_feed_lines.parquet")
    reasons, totals = {}, defaultdict(lambda: [None, None])
    for path, n, line in zip(feed.file_path, feed.line_no, feed.line):
        if n == 1 or line.strip() == "":
            continue
        reason, rec = brute.sales_record(line)
        if reason:
            reasons[(path, n)] = reason
            continue
        day, pid, amount, qty = rec
        t = totals[(day, pid)]
        if amount is not None:
            t[0] = (t[0] or Decimal(0)) + Decimal(amount)
        if qty is not None:
            t[1] = (t[1] or 0) + qty
    got_reasons = {(r.file_path, r.line_no): r.reason for r in sales.sales_feed_rejects(spark, sf001).collect()}
    assert got_reasons == reasons
    got = {(r.transaction_date, r.product_id): (r.total_sales, r.total_quantity)
           for r in sales.daily_sales(spark, sf001).collect()}
    assert got == {k: (None if s is None else float(s), q) for k, (s, q) in totals.items()}


def test_upload_screen_and_names(spark, sf001):
    up = pd.read_parquet(f"{sf001}/book_uploads.parquet")
    names = {}
    for r in up.itertuples():
        if brute.upload_extension(r.filename) in uploads.ALLOWED_EXTENSIONS and len(r.content) <= uploads.MAX_BYTES:
            clean = brute.secure_name(r.filename)
            if "." in clean:
                stem, ext = clean.rsplit(".", 1)
                stamp = r.uploaded_at.tz_convert("UTC").strftime("%Y-%m-%d-%H%M%S")
                names[r.upload_id] = f"{stem}-{stamp}.{ext}"
    got = {r.upload_id: r.object_name for r in uploads.name_upload_objects(spark, sf001).collect()}
    assert got == names
