"""Cover uploads: extension and size screening, object names, stored bytes and cover attachment."""

from __future__ import annotations

import datetime as dt
import json

from tallyloom.plans import uploads
from tallyloom.sources.blobs import read_blobs
from tests.conftest import write_tables

UP = "upload_id long, filename string, content_type string, book_id string, uploaded_at timestamp, content binary"
T = dt.datetime(2026, 1, 5, 8, 9, 10)


def make(spark, scratch):
    # File names and contents are made up for the test.
    rows = [
        (1, "a.png", "image/png", "b1", T, b"\x89PNG1"),
        (2, "a.tar.gif", None, "b1", T + dt.timedelta(hours=1), b"GIF2"),
        (3, "a.PNG", None, "b1", T, b"x"),
        (4, ".png", None, None, T, b"x"),
        (5, "a", None, None, T, b"x"),
        (6, "my cover.v2.png", "image/png", "b2", T, b"cover"),
        (7, "../../Ünïcode naïve.jpg", None, "b2", T, b"u"),
        (8, "big.jpg", None, "b3", T, b"x" * 20),
        (9, "", None, None, T, b""),
        (10, "my cover.v2.png", "image/png", "nobook", T, b"dup"),
        (11, "__.png", None, "b2", T, b"nodot"),
    ]
    docs = [("b1", json.dumps({"title": "t1", "imageUrl": "old.png"}), T),
            ("b2", json.dumps({"title": "t2", "imageUrl": ""}), T),
            ("b4", json.dumps({"title": "t4"}), T)]
    return write_tables(spark, scratch, {"book_uploads": (rows, UP),
                                         "book_docs": (docs, "doc_id string, doc string, updated_at timestamp")})


def test_screening(spark, scratch):
    folder = make(spark, scratch)
    got = {r.upload_id: r.reason for r in uploads.screen_uploads(spark, folder, max_bytes=10).collect()}
    assert got == {1: None, 2: None, 3: "extension", 4: "extension", 5: "extension", 6: None, 7: None,
                   8: "size", 9: "extension", 10: None, 11: None}


def test_object_names_and_collisions(spark, scratch):
    folder = make(spark, scratch)
    got = {r.upload_id: (r.object_name, r.collision) for r in uploads.name_upload_objects(spark, folder).collect()}
    assert got[6] == ("my_cover.v2-2026-01-05-080910.png", True)
    assert got[10] == ("my_cover.v2-2026-01-05-080910.png", True)
    assert got[7] == ("Unicode_naive-2026-01-05-080910.jpg", False)
    assert 11 not in got                      # cleans to "png": no dot left


def test_store_round_trip(spark, scratch):
    folder = make(spark, scratch)
    out = uploads.store_uploads(spark, folder, store=f"{scratch}/store").collect()
    stored = {r.upload_id: bytes(r.content) for r in spark.read.parquet(f"{scratch}/store").collect()}
    original = {r.upload_id: bytes(r.content) for r in spark.read.parquet(f"{folder}/book_uploads.parquet").collect()}
    assert stored and all(stored[k] == original[k] for k in stored)
    assert {r.upload_id: r.url for r in out}[6] == "https://covers.example.invalid/my_cover.v2-2026-01-05-080910.png"
    rejects = {r.upload_id: r.reason for r in spark.read.parquet(f"{scratch}/store_rejects").collect()}
    assert rejects[3] == "extension"


def test_newest_upload_becomes_cover(spark, scratch):
    folder = make(spark, scratch)
    got = {r.id: r.imageUrl for r in uploads.attach_book_uploads(spark, folder).collect()}
    assert got["b1"].endswith("/a.tar-2026-01-05-090910.gif")
    assert got["b2"].endswith("/my_cover.v2-2026-01-05-080910.png") or got["b2"].endswith("Unicode_naive-2026-01-05-080910.jpg")
    assert got["b4"] is None


def test_read_uploads_and_blob_files(spark, scratch):
    folder = make(spark, scratch)
    rows = {r.upload_id: r.n_bytes for r in uploads.read_uploads(spark, folder).collect()}
    assert 9 not in rows and rows[6] == 5
    for name, data in [("x.png", b"abc"), ("empty.png", b""), ("_hidden.png", b"zz")]:
        with open(f"{scratch}/{name}", "wb") as fh:
            fh.write(data)
    blobs = {r.filename: (r.n_bytes, bytes(r.content)) for r in read_blobs(spark, scratch, "*.png").collect()}
    assert blobs == {"x.png": (3, b"abc")}
