"""Small helpers that the corpus operators share."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import run_folder

# A table is broadcast only after it was counted and has at most so many rows of a few numbers (tens of MB).
MAX_BROADCAST_ROWS = 1_000_000


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back, so that a lost executor costs no more than a read."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(staged: DataFrame) -> DataFrame:
    """Mark a staged table for broadcast if its count allows it; otherwise Spark joins it by a shuffle."""
    return F.broadcast(staged) if staged.count() <= MAX_BROADCAST_ROWS else staged


def tidy(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``task``, after which its memory goes back to the system.

    A Python worker runs one task after another, and the C library keeps what
    their arrays have freed, beside which the next task's may not fit.
    """

    def give_back() -> None:
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
        if trim:
            trim(0)

    @functools.wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back()
        yield from task(batches)
        give_back()

    return run
