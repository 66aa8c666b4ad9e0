"""Document-store exports flattened to one column per known field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def document_fields(doc: Column, fields: list[str]) -> Column:
    """Struct of the named top-level text fields of a JSON document.

    An absent key or a JSON null gives NULL, ``''`` stays ``''``, other keys
    are ignored.
    """
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    return F.from_json(doc, schema, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})


def flatten_documents(df: DataFrame, key_col: str, doc_col: str, fields: list[str], key_name: str = "id") -> DataFrame:
    """One row per document: the document key (never a stray ``id`` field) and the fields."""
    return df.select(F.col(key_col).alias(key_name), document_fields(F.col(doc_col), fields).alias("_d")).select(
        key_name, *[F.col(f"_d.{f}").alias(f) for f in fields])
