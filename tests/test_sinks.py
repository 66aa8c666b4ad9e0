"""Writers: append by position, staged replacement, per-batch outputs and all-or-nothing JDBC publishing."""

from __future__ import annotations

import os

import pytest
from tallyloom.sinks.tables import (append_batch, append_table, compact_partitions, overwrite_table, read_batches,
                                     write_batch)
from tallyloom.sources.inferred import read_csv_inferred


def test_append_binds_by_position(spark, scratch):
    target = f"{scratch}/t"
    overwrite_table(spark.createDataFrame([(1, "a")], "id long, name string"), target)
    append_table(spark.createDataFrame([("2", "b")], "x string, y string"), target, by_position=True)
    rows = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert rows == [(1, "a"), (2, "b")]
    assert spark.read.parquet(target).schema.simpleString() == "struct<id:bigint,name:string>"


def test_staged_replacement_keeps_old_table_when_rows_fail(spark, scratch):
    target = f"{scratch}/t"
    overwrite_table(spark.createDataFrame([(1,)], "id long"), target)
    failing = spark.createDataFrame([("x",)], "v string").selectExpr("CAST(v AS INT) AS id")   # ANSI cast error
    with pytest.raises(Exception):
        overwrite_table(failing, target, staging=f"{scratch}/staging")
    assert [r.id for r in spark.read.parquet(target).collect()] == [1]


def test_batches_overwrite_their_own_folder(spark, scratch):
    target = f"{scratch}/b"
    assert read_batches(spark, target, schema="id long, batch_id long").count() == 0
    for _ in range(2):
        write_batch(spark.createDataFrame([(1,), (2,)], "id long"), target, 0)
    write_batch(spark.createDataFrame([(3,)], "id long"), target, 1)
    assert sorted((r.id, r.batch_id) for r in read_batches(spark, target).collect()) == [(1, 0), (2, 0), (3, 1)]


def test_appended_batches_join_the_rows_of_a_live_table(spark, scratch):
    target = f"{scratch}/live"
    spark.range(2).write.parquet(target)
    for _ in range(2):  # the second time is a replay
        append_batch(spark.range(5, 8), target, "b1")
    append_batch(spark.createDataFrame([("9",)], "other string"), target, "b2", by_position=True)
    assert sorted(r["id"] for r in spark.read.parquet(target).collect()) == [0, 1, 5, 6, 7, 9]


def test_an_interrupted_append_is_finished(spark, scratch):
    target = f"{scratch}/live"
    record = f"{target}/_appended/b1"
    spark.range(6).repartition(3).write.parquet(record)
    moved = sorted(name for name in os.listdir(record) if name.endswith(".parquet"))[0]
    os.rename(f"{record}/{moved}", f"{target}/b1-{moved}")  # one file had arrived before the interruption
    append_batch(spark.range(6), target, "b1")
    assert sorted(r["id"] for r in spark.read.parquet(target).collect()) == [0, 1, 2, 3, 4, 5]


def test_inferred_columns_follow_each_header(spark, scratch):
    os.makedirs(f"{scratch}/in/deep")
    for name, text in {"a.csv": "x,y\n1,p\n", "deep/b.csv": "y,x\nq,2\n", "c.csv": "x\n3\n", "d.csv": "x,y\n4,r\n"}.items():
        with open(f"{scratch}/in/{name}", "w") as file:
            file.write(text)
    found = read_csv_inferred(spark, f"{scratch}/in")
    assert {(r["x"], r["y"]) for r in found.collect()} == {(1, "p"), (2, "q"), (3, None), (4, "r")}


def test_compaction_joins_small_files_of_chosen_dates(spark, scratch):
    rows = spark.range(3000).selectExpr("id % 3 as day", "id as n")
    for _ in range(3):
        rows.repartition(4).write.mode("append").partitionBy("day").parquet(f"{scratch}/report")
    before = {r["day"]: r for r in compact_partitions(spark, f"{scratch}/report", "day", rows.where("day < 2")).collect()}
    assert {day: (r["files_before"], r["files_after"]) for day, r in before.items()} == {0: (12, 1), 1: (12, 1)}
    assert len([n for n in os.listdir(f"{scratch}/report/day=2") if n.endswith(".parquet")]) == 12
    found = spark.read.parquet(f"{scratch}/report")
    assert found.count() == 9000 and found.exceptAll(rows.union(rows).union(rows).selectExpr("n", "cast(day as int)")).isEmpty()
    kept = os.listdir(f"{scratch}/report/day=0")
    again = compact_partitions(spark, f"{scratch}/report", "day", rows.where("day < 2")).collect()
    assert [(r["files_before"], r["files_after"]) for r in again] == [(1, 1)] * 2
    assert os.listdir(f"{scratch}/report/day=0") == kept
    parts = compact_partitions(spark, f"{scratch}/report", "day", rows.where("day = 2"), target_bytes=2500).collect()
    assert 1 < parts[0]["files_after"] < 12
