"""Global row numbers in a sort order without a single-partition window.

Rows are range-partitioned and sorted within partitions; each row's position
inside its partition comes from ``monotonically_increasing_id`` (partition
index in the upper bits, position in the lower 33).  The numbered rows are
checkpointed so every later use sees the same positions, the per-partition
counts (one row per partition, so their size is bounded by the partition
count, not the data) become offsets, and a broadcast join adds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: list[Column], out: str = "position", start: int = 0) -> DataFrame:
    """Add ``out`` = start + 1, start + 2, ... following ``order`` (which should be total)."""
    checkpoint_root(df.sparkSession)
    tagged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    tagged = tagged.select("*", F.shiftright("_mid", 33).alias("_pid"),
                           F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)).alias("_local"))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(out, (F.lit(start) + F.col("_off") + F.col("_local") + 1).cast("bigint")).drop(
        "_mid", "_pid", "_local", "_off")
