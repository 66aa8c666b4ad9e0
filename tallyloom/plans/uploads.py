"""Cover uploads: screen, name, store and attach to books.

``book_uploads`` holds one row per upload (upload_id, filename,
content_type, book_id, uploaded_at, content).  Accepted uploads have an
allowed extension (case-sensitive) and at most ``max_bytes`` of content;
they are stored under a sanitised, time-stamped object name and the newest
stored upload of a book becomes its cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.names import extension, secure_name, timestamped_name
from tallyloom.plans.books import read_book_docs
from tallyloom.session import run_folder
from tallyloom.sinks.tables import overwrite_table
from tallyloom.sources.tables import read_table

# Cover image extensions the catalogue accepts, compared case-sensitively.
ALLOWED_EXTENSIONS = ["png", "jpg", "jpeg", "gif"]
MAX_BYTES = 8 * 1024 * 1024
BASE_URL = "https://covers.example.invalid"


def screen(uploads: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Adds ``accepted`` and ``reason`` ('extension' checked first, then 'size')."""
    ext_ok = extension(F.col("filename")).isin(*ALLOWED_EXTENSIONS)
    size_ok = F.octet_length("content") <= max_bytes
    reason = F.when(~ext_ok, "extension").when(~size_ok, "size")
    return uploads.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def object_names(accepted: DataFrame) -> DataFrame:
    """Object names for accepted uploads with a dot in their cleaned name."""
    clean = accepted.withColumn("_clean", secure_name(F.col("filename"))).where(F.col("_clean").contains("."))
    return clean.withColumn("object_name", timestamped_name(F.col("_clean"), F.col("uploaded_at"))).drop("_clean")


def name_objects(accepted: DataFrame) -> DataFrame:
    """``object_names`` with a flag for names that several uploads share.

    Collisions are counted with a grouped count joined back, so a name shared
    by very many uploads is pre-aggregated rather than gathered in one task.
    """
    named = object_names(accepted)
    counts = named.groupBy("object_name").agg(F.count(F.lit(1)).alias("_n"))
    return named.join(counts, "object_name").withColumn("collision", F.col("_n") > 1).drop("_n")


def public_urls(named: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    return named.withColumn("url", F.concat(F.lit(base_url), F.lit("/"), F.col("object_name")))


def store_objects(named: DataFrame, store: str) -> None:
    """Write the bytes with their content type and URL under their object names (a Parquet object table).

    Each task writes the uploads it reads; their bytes are never shuffled.
    """
    overwrite_table(named.select("object_name", "url", "content_type", "content", "upload_id"), store)


def _uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "book_uploads")


def screen_uploads(spark: SparkSession, folder: str, max_bytes: int = MAX_BYTES) -> DataFrame:
    return screen(_uploads(spark, folder), max_bytes).select("upload_id", "accepted", "reason")


def named_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return name_objects(screen(_uploads(spark, folder)).where("accepted"))


def name_upload_objects(spark: SparkSession, folder: str) -> DataFrame:
    return named_uploads(spark, folder).select("upload_id", "object_name", "collision")


def store_uploads(spark: SparkSession, folder: str, base_url: str = BASE_URL, store: str | None = None) -> DataFrame:
    """Store accepted uploads and list their URLs; rejected uploads are written with reasons."""
    root = store or run_folder(spark, "cover_store")
    screened = screen(_uploads(spark, folder))
    overwrite_table(screened.where(~F.col("accepted")).select("upload_id", "filename", "reason"), f"{root}_rejects")
    store_objects(public_urls(object_names(screened.where("accepted")), base_url), root)
    return spark.read.parquet(root).select("upload_id", "object_name", "url", "content_type",
                                           F.octet_length("content").cast("bigint").alias("n_bytes"))


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads that carry a file: non-empty name and non-empty content."""
    up = _uploads(spark, folder)
    return (up.where((F.col("filename") != "") & (F.octet_length("content") > 0))
            .select("upload_id", "filename", F.octet_length("content").cast("bigint").alias("n_bytes"), "content"))


def newest_cover(stored: DataFrame) -> DataFrame:
    """Per book: URL of its newest upload (ties: larger upload_id), pre-aggregated per partition."""
    pick = F.max_by(F.col("url"), F.struct(F.col("uploaded_at"), F.col("upload_id")))
    return stored.where(F.col("book_id").isNotNull()).groupBy("book_id").agg(pick.alias("new_url"))


def attach_covers(books: DataFrame, stored: DataFrame) -> DataFrame:
    covers = newest_cover(stored).withColumnRenamed("book_id", "id")
    return (books.join(covers, "id", "left")
            .select("id", F.coalesce(F.col("new_url"), F.col("imageUrl")).alias("imageUrl"),
                    F.col("new_url").isNotNull().alias("_changed")))


def attach_book_uploads(spark: SparkSession, folder: str, base_url: str = BASE_URL) -> DataFrame:
    stored = public_urls(named_uploads(spark, folder), base_url).select("upload_id", "book_id", "uploaded_at", "url")
    return attach_covers(read_book_docs(spark, folder), stored).select("id", "imageUrl")


# ---------------------------------------------------------------- reference SQL (DuckDB) for the defaults

SQL_SCREEN_UPLOADS = """
SELECT upload_id, reason IS NULL AS accepted, reason
FROM (
  SELECT upload_id,
         CASE WHEN regexp_extract(regexp_extract(filename, '(?s)([^/]*)$', 1), '(?s)^.+\\.([^.]*)$', 1)
                   NOT IN ('png', 'jpg', 'jpeg', 'gif') THEN 'extension'
              WHEN octet_length(content) > 8388608 THEN 'size' END AS reason
  FROM book_uploads
) s
"""

SQL_READ_UPLOADS = """
SELECT upload_id, filename, CAST(octet_length(content) AS BIGINT) AS n_bytes, content
FROM book_uploads WHERE filename <> '' AND octet_length(content) > 0
"""
