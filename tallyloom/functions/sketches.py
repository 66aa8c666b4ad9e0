"""Estimates from sketches that merge across partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def estimated_distinct(column: str, log_buckets: int = 14) -> Column:
    """Estimated number of distinct non-NULL values; 2^14 buckets keep the usual error below 1 %."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, log_buckets)).cast("double")
