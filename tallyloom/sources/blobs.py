"""Files read as rows of path, size and bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_blobs(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Every file under ``path`` (recursively) as (path, filename, n_bytes, modified, content).

    Spark's binary file source skips names starting with ``_`` or ``.``; empty
    files are dropped, as an upload without content carries no file.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    return (df.where(F.col("length") > 0)
            .select("path", F.regexp_extract("path", r"([^/]*)$", 1).alias("filename"),
                    F.col("length").alias("n_bytes"), F.col("modificationTime").alias("modified"), "content"))
