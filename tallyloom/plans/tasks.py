"""Outbox tasks: which are due at a given time, and the workflow arithmetic on their inputs.

``task_outbox`` holds (task_id, received_at, body) where body is the JSON
request: an optional ``delay_seconds`` and an optional integer ``input``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import json as J
from tallyloom.functions.times import utc_literal
from tallyloom.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 2, 15)
FACTOR = 2.33


def task_requests(outbox: DataFrame) -> DataFrame:
    """Outbox rows whose body is a JSON object, with the body parsed once."""
    parsed = J.accept_repeated_keys(outbox).withColumn("_v", J.parse(F.col("body")))
    return parsed.where(J.is_object(F.col("_v")))


def integer_member(variant: Column, text: Column, name: str) -> Column:
    value = J.member(variant, name)
    return F.when(J.is_integer(value), F.try_variant_get(variant, f"$.{name}", "bigint"))


def due_time(received: Column, delay_variant: Column) -> Column:
    """received + max(delay, 0) seconds, to the microsecond; a missing or non-numeric delay is 0.

    NULL (never due) if the delay is too long for a timestamp.
    """
    seconds = F.when(J.is_number(delay_variant), F.try_variant_get(delay_variant, "$", "double")).otherwise(0.0)
    exact = F.coalesce(F.try_variant_get(delay_variant, "$", "decimal(38,6)"), F.lit(0))
    micros = F.when(seconds < 1e12, (F.greatest(exact, F.lit(0)) * 1000000).try_cast("bigint"))
    return F.timestamp_micros(F.unix_micros(received) + F.when(J.is_number(delay_variant), micros).otherwise(0))


def due_records(requests: DataFrame, as_of) -> DataFrame:
    due = due_time(F.col("received_at"), J.member(F.col("_v"), "delay_seconds"))
    return requests.withColumn("due_at", due).where(F.col("due_at") <= utc_literal(as_of))


def log_bucket(value: Column, factor: float = FACTOR) -> list[Column]:
    """[scaled, ln_scaled, floor_ln]: value * factor, its natural log (NULL unless positive) and the floor."""
    scaled = value.cast("double") * F.lit(factor)
    ln_scaled = F.when(scaled > 0, F.ln(scaled))
    return [scaled.alias("scaled"), ln_scaled.alias("ln_scaled"), F.floor(ln_scaled).cast("bigint").alias("floor_ln")]


def due_tasks(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    req = task_requests(read_table(spark, folder, "task_outbox"))
    return due_records(req, as_of).select("task_id", "due_at",
                                          integer_member(F.col("_v"), F.col("body"), "input").alias("input"))


def task_value_floor(spark: SparkSession, folder: str) -> DataFrame:
    req = task_requests(read_table(spark, folder, "task_outbox"))
    with_input = req.select("task_id", integer_member(F.col("_v"), F.col("body"), "input").alias("input"))
    return with_input.select("task_id", "input", *log_bucket(F.col("input")))


# ---------------------------------------------------------------- reference SQL (DuckDB) for the defaults

_SQL_REQUESTS = """
SELECT task_id, received_at, body FROM task_outbox WHERE json_valid(body) AND json_type(body) = 'OBJECT'
"""

SQL_DUE_TASKS = f"""
SELECT task_id, due_at,
       CASE WHEN json_type(body, '$.input') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(body, '$.input') AS BIGINT) END AS input
FROM (
  SELECT *, received_at + to_microseconds(CAST(round(greatest(
           CASE WHEN json_type(body, '$.delay_seconds') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(body, '$.delay_seconds') AS DOUBLE) ELSE 0 END, 0) * 1000000) AS BIGINT))
         AS due_at
  FROM ({_SQL_REQUESTS}) r
) t
WHERE due_at <= TIMESTAMPTZ '2026-02-15 00:00:00+00'
"""

SQL_TASK_VALUE_FLOOR = f"""
SELECT task_id, input, scaled, ln_scaled, CAST(floor(ln_scaled) AS BIGINT) AS floor_ln
FROM (
  SELECT task_id, input, scaled, CASE WHEN scaled > 0 THEN ln(scaled) END AS ln_scaled
  FROM (
    SELECT task_id, input, CAST(input AS DOUBLE) * CAST(2.33 AS DOUBLE) AS scaled
    FROM (
      SELECT task_id, CASE WHEN json_type(body, '$.input') IN ('BIGINT', 'UBIGINT')
                           THEN CAST(json_extract(body, '$.input') AS BIGINT) END AS input
      FROM ({_SQL_REQUESTS}) r
    ) a
  ) b
) c
"""
