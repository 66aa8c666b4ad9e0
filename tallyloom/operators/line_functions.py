"""Caller-supplied line functions run during a load.

A line function maps one text line to a JSON object text, or to None to drop
the line.  Column functions (Column -> Column) stay in the JVM; plain Python
functions run in Arrow batches through a pandas UDF.  Results are parsed under
the declared schema; results that do not parse as a JSON object are
returned separately so a load can quarantine them.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _python_column(fn: Callable[[str], str | None], line: Column) -> Column:
    def apply(lines: pd.Series) -> pd.Series:
        return lines.map(lambda s: None if s is None else fn(s))
    return F.pandas_udf(apply, "string")(line)


def transform_lines(lines: DataFrame, fn: Callable, schema: T.StructType | str, line_col: str = "line",
                    column_fn: bool = False) -> tuple[DataFrame, DataFrame]:
    """(records under ``schema``, lines whose result is not a JSON object).

    Lines for which ``fn`` returns None are dropped.  Extra JSON keys are
    ignored and absent keys load as NULL.
    """
    result = fn(F.col(line_col)) if column_fn else _python_column(fn, F.col(line_col))
    out = lines.withColumn("_result", result).where(F.col("_result").isNotNull())
    is_object = F.coalesce(F.schema_of_variant(F.try_parse_json("_result")).startswith("OBJECT<"), F.lit(False))
    parsed = out.where(is_object).select(F.from_json("_result", schema).alias("_r")).select("_r.*")
    bad = out.where(~is_object).drop("_result")
    return parsed, bad
