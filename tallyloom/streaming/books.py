"""The book collection maintained from the change-log stream.

Each micro-batch keeps its last change per book and writes it under the batch
id.  The collection is the snapshot with the latest change per book (largest
seq over all batches) applied, so arrival order, batch split and replays do
not matter: a replayed batch overwrites its own folder and max-by-seq is
idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.changes import latest_per_key
from tallyloom.plans import books
from tallyloom.plans.books import changed_collection, flatten
from tallyloom.session import run_folder
from tallyloom.sinks.tables import overwrite_table, read_batches, write_batch
from tallyloom.sources.tables import read_table, stream_table
from tallyloom.streaming.runner import run_stream

CHANGE_SCHEMA = "book_id string, seq bigint, op string, doc string, batch_id bigint"


def collect_changes_stream(changes: DataFrame, root: str, trigger: dict | None = None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_per_key(batch, "book_id", "seq", ["op", "doc"]), f"{root}/changes", batch_id)
    return run_stream(changes, handle, f"{root}/_checkpoint", trigger)


def current_collection(spark: SparkSession, snapshot_raw: DataFrame, root: str) -> DataFrame:
    changes = read_batches(spark, f"{root}/changes", schema=CHANGE_SCHEMA)
    return flatten(changed_collection(snapshot_raw, changes), "id", "doc")


def stream_book_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Collection after the whole change stream; the collection table is written."""
    root = run_folder(spark, "book_stream")
    snapshot = read_table(spark, folder, "book_docs")
    collect_changes_stream(stream_table(spark, folder, "book_changes"), root)
    overwrite_table(current_collection(spark, snapshot, root), f"{root}/collection")
    return spark.read.parquet(f"{root}/collection")

# After the whole stream the collection equals the batch change-log application.
SQL_STREAM_BOOK_CHANGES = books.SQL_APPLY_BOOK_CHANGES
