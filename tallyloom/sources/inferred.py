"""Full refresh of a table from any folder of headed CSV files, with inferred types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.sinks.tables import overwrite_table
from tallyloom.sources.files import plain_path


def read_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Names from each file's header, types inferred from the data (one extra scan; a
    ``sampling_ratio`` below 1 shortens it on large inputs).

    Spark binds the columns of all files to one header by position, so files
    are read together only with those of the same header, and the parts are
    united by name; a column that a file lacks is NULL there.
    """
    first = (spark.read.option("recursiveFileLookup", "true").text(path)
             .select(plain_path(F.col("_metadata.file_path")).alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("row"), "value").where("block = 0"))
    headers = first.groupBy("file").agg(F.min_by("value", "row").alias("header"))
    kinds = [r["header"] for r in headers.select("header").distinct().orderBy("header").collect()]  # one row a kind of file
    reader = (spark.read.option("header", "true").option("inferSchema", "true")
              .option("samplingRatio", sampling_ratio).option("recursiveFileLookup", "true"))
    if len(kinds) < 2:
        return reader.csv(path)
    parts = [reader.csv([r["file"] for r in headers.where(F.col("header") == kind).select("file").collect()]) for kind in kinds]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def load_inferred(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Replace ``target`` with the inferred read of ``path``; prints nothing, returns the new table."""
    overwrite_table(read_csv_inferred(spark, path), target)
    return spark.read.parquet(target)
