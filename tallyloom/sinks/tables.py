"""Table writers on plain Parquet folders (or any file format Spark writes) and on tables of the catalog.

A target with a slash is a folder; any other is a name in the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallyloom.session import run_folder


def _save(writer: DataFrameWriter, target: str) -> None:
    if "/" in target:
        writer.save(target)
    else:
        writer.saveAsTable(target)


def read_target(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """The table that the writers of this module left in ``target``."""
    return spark.read.format(fmt).load(target) if "/" in target else spark.read.table(target)


def overwrite_table(df: DataFrame, target: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                    staging: str | None = None, options: dict | None = None) -> None:
    """Replace all rows of ``target``; create it when absent.

    With ``staging`` the rows are first written (and so fully computed and
    validated) there, and only then copied over the old table, so a failing
    load never leaves the target empty or half-written.
    """
    spark = df.sparkSession
    if staging:
        _save(df.write.mode("overwrite").format(fmt), staging)
        df = read_target(spark, staging, fmt)
    # "static" also removes partitions that have no new rows, whatever the session's setting.
    writer = df.write.mode("overwrite").format(fmt).option("partitionOverwriteMode", "static").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _save(writer, target)


def bind_by_position(df: DataFrame, target: str, fmt: str = "parquet") -> DataFrame:
    """``df`` under the column names and types of the table ``target``."""
    existing = read_target(df.sparkSession, target, fmt).schema
    return df.toDF(*existing.names).select(*[F.col(f.name).cast(f.dataType) for f in existing])


def append_table(df: DataFrame, target: str, fmt: str = "parquet", by_position: bool = False,
                 partition_by: list[str] | None = None) -> None:
    """Append rows; with ``by_position`` columns bind to the existing table's names by position."""
    if by_position:
        df = bind_by_position(df, target, fmt)
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _save(writer, target)


def append_batch(df: DataFrame, target: str, batch: str, fmt: str = "parquet", by_position: bool = False) -> None:
    """Append the rows of ``batch`` to the table in the folder ``target``, once however often it is replayed.

    The rows are written whole to ``<target>/_appended/<batch>``, which readers
    don't see, and their files are then moved beside those that the table has.
    The emptied folder stays as the record of the finished batch: a replay
    finds it, writes nothing, and moves only what an interruption left behind.
    Batches of different writers need names of their own.
    """
    spark = df.sparkSession
    record = f"{target.rstrip('/')}/_appended/{batch}"
    if not path_exists(spark, f"{record}/_SUCCESS"):
        (bind_by_position(df, target, fmt) if by_position else df).write.mode("overwrite").format(fmt).save(record)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = folder(record).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in files.listStatus(folder(record)):
        name = status.getPath().getName()
        if name[0] not in "._" and not files.rename(status.getPath(), folder(f"{target.rstrip('/')}/{batch}-{name}")):
            raise OSError(f"could not move {status.getPath()} into the table {target}")


def write_batch(df: DataFrame, target: str, batch_id: int | str, fmt: str = "parquet") -> None:
    """Write a micro-batch's rows under ``target/batch_id=<id>``.

    Replaying the batch overwrites the same folder, so the table never holds a
    batch twice; readers see all batches through partition discovery.  Streams
    that share a target need ids of their own.
    """
    df.write.mode("overwrite").format(fmt).save(f"{target.rstrip('/')}/batch_id={batch_id}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_batches(spark: SparkSession, target: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """All batches written by ``write_batch`` (the ``batch_id`` column included).

    With a ``schema`` a table that no batch has written yet reads as empty.
    """
    if schema is not None and not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt).option("basePath", target)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(target)


def overwrite_partitions(df: DataFrame, target: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").format(fmt).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).save(target))


def empty_partitions(rows: DataFrame, target: str, column: str, values: list, fmt: str = "parquet") -> None:
    """Leave the partitions ``column=value`` of ``target`` that exist without rows; ``rows`` gives the columns."""
    nothing = rows.sparkSession.createDataFrame([], rows.drop(column).schema)
    for value in values:
        partition = f"{target.rstrip('/')}/{column}={value}"
        if path_exists(rows.sparkSession, partition):
            nothing.write.mode("overwrite").format(fmt).save(partition)


def _partition_files(spark: SparkSession, target: str, column: str, values: DataFrame, fmt: str) -> DataFrame:
    """For each of the ``values`` of the partition ``column`` its data files: ``n_files`` and ``n_bytes``."""
    files = spark.read.format(fmt).load(target).select(
        column, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).distinct()
    return files.join(values, column, "left_semi").groupBy(column).agg(F.count("*").alias("n_files"), F.sum("size").alias("n_bytes"))


def compact_partitions(spark: SparkSession, target: str, column: str, values: DataFrame,
                       target_bytes: int = 128 << 20, fmt: str = "parquet") -> DataFrame:
    """Rewrite partitions of the table in the folder ``target`` into as few files as ``target_bytes`` allow.

    Only partitions whose ``column`` is in ``values`` and that have more files
    than they need are touched.  Their rows are copied to a staging table first
    and stay the same.  Returns ``column``, ``files_before`` and ``files_after``.
    """
    values = values.select(column).distinct()
    root = run_folder(spark, "compaction")
    overwrite_table(_partition_files(spark, target, column, values, fmt), f"{root}/before")
    before = spark.read.parquet(f"{root}/before")
    wanted = before.withColumn("_parts", F.ceil(F.col("n_bytes") / target_bytes)).where("n_files > _parts").select(column, "_parts")
    if not wanted.isEmpty():
        rows = spark.read.format(fmt).load(target).join(wanted, column)
        overwrite_table(rows, f"{root}/rows")
        rows = spark.read.parquet(f"{root}/rows")
        part = F.pmod(F.xxhash64(*[c for c in rows.columns if c != "_parts"]), "_parts")
        n_files = int(wanted.agg(F.sum("_parts")).first()[0])  # named, so that Spark doesn't join the parts again
        overwrite_partitions(rows.repartition(n_files, column, part).drop("_parts"), target, [column], fmt)
    after = _partition_files(spark, target, column, values, fmt).select(column, F.col("n_files").alias("files_after"))
    return before.select(column, F.col("n_files").alias("files_before")).join(after, column)
