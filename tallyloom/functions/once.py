"""Evaluate derived columns once per row.

Catalyst pushes a filter below the projection that defines its columns and
substitutes their expressions, so a filter on a validation result would
re-run the parsing behind every column it mentions.  Columns produced by a
generator are not substituted, so emitting the derived values as one
generated row keeps every later filter and projection working on the
computed values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, *columns: Column) -> DataFrame:
    """``df`` plus ``columns`` (each aliased), computed once per row."""
    return df.select("*", F.inline(F.array(F.struct(*columns))))
