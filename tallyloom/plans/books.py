"""Book catalogue: flatten the document export, apply the change log, issue ids, list and look up.

``book_docs`` is the document-store export (doc_id, doc JSON, updated_at) and
``book_changes`` its change log (seq, op 'set' or 'delete', book_id, doc,
changed_at); ``seq`` orders the changes and a repeated delivery is an
identical row.  A 'set' replaces the whole document.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.changes import (MissingKeys, apply_change_log, delete_by_key, latest_per_key, lookup_keys,
                                         replace_by_key)
from tallyloom.operators.earlier import in_parts, last_before
from tallyloom.operators.numbering import number_rows
from tallyloom.session import run_folder
from tallyloom.sinks.tables import overwrite_table, read_batches, write_batch
from tallyloom.sources.documents import document_fields, flatten_documents
from tallyloom.sources.tables import read_table

BOOK_FIELDS = ["title", "author", "publishedDate", "description", "imageUrl"]
DEFAULT_COVER = "no-cover.png"
UNKNOWN_AUTHOR = "Unknown"


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "book_docs")


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "book_changes")


def flatten(raw: DataFrame, key_col: str = "doc_id", doc_col: str = "doc") -> DataFrame:
    return flatten_documents(raw, key_col, doc_col, BOOK_FIELDS)


def changed_collection(snapshot_raw: DataFrame, changes: DataFrame) -> DataFrame:
    """(id, doc) after the whole change log: last seq per book wins."""
    snapshot = snapshot_raw.select(F.col("doc_id").alias("id"), "doc")
    return apply_change_log(snapshot, changes.select("book_id", "seq", "op", "doc"), key="id", seq="seq",
                            op="op", payload=["doc"], changes_key="book_id").select("id", "doc")


def display_values(books: DataFrame, cover: str = DEFAULT_COVER) -> DataFrame:
    """Author and cover as shown: exact '' or NULL replaced by the defaults."""
    author = F.when(F.col("author").isNull() | (F.col("author") == ""), F.lit(UNKNOWN_AUTHOR)).otherwise(F.col("author"))
    image = F.when(F.col("imageUrl").isNull() | (F.col("imageUrl") == ""), F.lit(cover)).otherwise(F.col("imageUrl"))
    return books.withColumn("author_shown", author).withColumn("cover", image)


def sorted_by_title(books: DataFrame) -> DataFrame:
    """Books with a title, numbered by title then id in code point order."""
    titled = books.where(F.col("title").isNotNull())
    return number_rows(titled, [F.col("title").asc(), F.col("id").asc()], out="position")


def read_book_docs(spark: SparkSession, folder: str) -> DataFrame:
    return flatten(_docs(spark, folder))


def apply_book_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The collection after the change log; the new snapshot table is written."""
    state = flatten(changed_collection(_docs(spark, folder), _changes(spark, folder)), "id", "doc")
    out = run_folder(spark, "book_snapshot")
    overwrite_table(state, out)
    return spark.read.parquet(out)


def change_outcomes(books: DataFrame, changes: DataFrame) -> DataFrame:
    """What each change met at its turn: 'created', 'replaced', 'deleted' or 'missing' (a delete of no book).

    ``books`` has ``id``.  The change before tells whether the book exists; only
    the first change of each book is looked up in ``books``.
    """
    log = changes.select("seq", "book_id", "op").dropDuplicates(["seq"])
    key, order = ["book_id"], ["seq"]
    log = last_before(in_parts(log, key, order), key, order, F.col("op"), "before")
    first = log.where("before is null").join(
        books.select(F.col("id").alias("book_id"), F.lit("set").alias("stored")).distinct(), "book_id", "left")
    known = first.withColumn("before", F.col("stored")).drop("stored").unionByName(log.where("before is not null"))
    exists = F.coalesce(F.col("before") == "set", F.lit(False))
    outcome = F.when(F.col("op") == "set", F.when(exists, "replaced").otherwise("created")).otherwise(
        F.when(exists, "deleted").otherwise("missing"))
    return known.select("seq", "book_id", "op", outcome.alias("outcome"))


def replay_changes(books: DataFrame, changes: DataFrame, store: str, on_missing: str = "report") -> DataFrame:
    """Apply the change log to ``books`` (``doc_id``, ``doc``), write the collection to ``store``, return the outcomes.

    With ``on_missing="error"`` a delete of a book that doesn't exist raises
    ``MissingKeys`` before anything is written, so ``store`` stays as it was.
    """
    spark = books.sparkSession
    report = run_folder(spark, "book_change_outcomes")
    overwrite_table(change_outcomes(books.select(F.col("doc_id").alias("id")), changes), report)
    outcomes = spark.read.parquet(report)
    if on_missing == "error":
        missing = outcomes.where("outcome = 'missing'").orderBy("seq").first()
        if missing:
            raise MissingKeys(f"change {missing['seq']} deletes {missing['book_id']!r}, which doesn't exist")
    overwrite_table(flatten(changed_collection(books, changes), "id", "doc"), store)
    return outcomes


def book_change_outcomes(spark: SparkSession, folder: str, store: str | None = None,
                         on_missing: str = "report") -> DataFrame:
    """Replay the change log over the exported books and report what each change did."""
    return replay_changes(_docs(spark, folder), _changes(spark, folder), store or run_folder(spark, "book_snapshot"),
                          on_missing)


def start_history(books: DataFrame, root: str) -> None:
    """Begin a history in ``root`` with one version of each of the ``books`` (``doc_id``, ``doc``)."""
    write_batch(books.selectExpr("doc_id as id", "cast(null as bigint) as from_seq", "cast(null as timestamp) as valid_from",
                                 "doc"), f"{root}/open", 0)


def extend_history(changes: DataFrame, root: str, piece: int) -> None:
    """Add the ``piece``-th piece of the change log (from 1) to the history in ``root``.

    Versions that the changes end go to ``root/ended`` and are never written
    again; those that still hold are carried over to this piece's ``root/open``.
    Loading a piece again gives the same tables.  Changes of earlier pieces that
    are delivered again are left out.
    """
    spark = changes.sparkSession
    current = spark.read.parquet(f"{root}/open/batch_id={piece - 1}")
    loaded = current.agg(F.max("from_seq")).first()[0]
    if piece > 1:
        ended = read_batches(spark, f"{root}/ended").where(F.col("batch_id") < piece).agg(F.max("to_seq")).first()[0]
        loaded = max((n for n in (loaded, ended) if n is not None), default=None)
    new = changes.dropDuplicates(["seq"]).where(F.lit(loaded is None) | (F.col("seq") > F.lit(loaded)))
    log = current.withColumn("op", F.lit("stored")).unionByName(new.select(
        F.col("book_id").alias("id"), F.col("seq").alias("from_seq"), F.col("changed_at").alias("valid_from"), "doc", "op"))
    # Backwards, so that the change before is the one that follows in the log; stored versions come last.
    log = log.withColumn("_stored", F.col("op") == "stored").withColumn("_back", -F.col("from_seq"))
    key, order = ["id"], ["_stored", "_back"]
    change = F.when(~F.col("_stored"), F.struct(F.col("from_seq").alias("seq"), F.col("valid_from").alias("at")))
    versions = last_before(in_parts(log, key, order), key, order, change, "next").where("op != 'delete'").select(
        "id", "from_seq", F.col("next.seq").alias("to_seq"), "valid_from", F.col("next.at").alias("valid_to"), "doc")
    staged = run_folder(spark, "book_versions")
    overwrite_table(versions, staged)
    versions = spark.read.parquet(staged)
    write_batch(versions.where("to_seq is not null"), f"{root}/ended", piece)
    write_batch(versions.where("to_seq is null").drop("to_seq", "valid_to"), f"{root}/open", piece)


def read_history(spark: SparkSession, root: str, piece: int) -> DataFrame:
    """Every version of every book after the ``piece``-th piece of the change log; ``to_seq`` is NULL for those that hold."""
    ended = read_batches(spark, f"{root}/ended").where(F.col("batch_id") <= piece).drop("batch_id")
    current = spark.read.parquet(f"{root}/open/batch_id={piece}")
    versions = ended.unionByName(current, allowMissingColumns=True)
    return versions.withColumn("_d", document_fields(F.col("doc"), BOOK_FIELDS)).select(
        "id", "from_seq", "to_seq", "valid_from", "valid_to", *[F.col(f"_d.{f}").alias(f) for f in BOOK_FIELDS])


def book_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every version of every book with the changes that began and ended it."""
    root = root or run_folder(spark, "book_history")
    start_history(_docs(spark, folder), root)
    extend_history(_changes(spark, folder), root, 1)
    return read_history(spark, root, 1)


def replace_books(spark: SparkSession, folder: str) -> DataFrame:
    """Latest 'set' per book replaces (or creates) the whole record; deletes ignored."""
    sets = latest_per_key(_changes(spark, folder).where(F.col("op") == "set"), "book_id", "seq", ["doc"])
    target = _docs(spark, folder).select(F.col("doc_id").alias("id"), "doc")
    merged = replace_by_key(target, sets.select("book_id", "doc"), "id", rows_key="book_id")
    return flatten(merged, "id", "doc")


def delete_books(spark: SparkSession, folder: str) -> DataFrame:
    keys = _changes(spark, folder).where(F.col("op") == "delete").select("book_id")
    return delete_by_key(_docs(spark, folder).select(F.col("doc_id").alias("id")), keys, "id", keys_col="book_id")


def insert_books_with_ids(spark: SparkSession, folder: str, start: int = 0) -> DataFrame:
    """Issue counted ids from the high-water mark ``start`` in (updated_at, doc_id) order.

    The next high-water mark is ``start`` plus the row count (see ``next_high_water_mark``).
    """
    numbered = number_rows(_docs(spark, folder).select("doc_id", "updated_at"),
                           [F.col("updated_at").asc(), F.col("doc_id").asc()], out="_k", start=start)
    return numbered.select(F.col("_k").cast("string").alias("new_id"), "doc_id")


def opaque_id(key: F.Column, store_key: str) -> F.Column:
    """An id that tells nothing about ``key`` to those who don't know ``store_key``, and is the same when computed again."""
    return F.substring(F.sha2(F.concat(F.lit(f"{store_key}/"), key).cast("binary"), 256), 1, 32)


def list_records(records: DataFrame, order: str | None = None) -> DataFrame:
    """Number records by ``position``: in insertion order, or by a text field, where records without it are left out."""
    if order is None:
        return number_rows(records, [F.col("updated_at").asc(), F.col("old_id").asc()])
    return number_rows(records.where(F.col(order).isNotNull()), [F.col(order).asc(), F.col("old_id").asc()])


def migrate_book_store(spark: SparkSession, folder: str, root: str | None = None, store_key: str | None = None,
                       order: str | None = None) -> DataFrame:
    """Move all exported books and their uploads to a new store under opaque ids, and list it.

    Writes ``root/books`` and ``root/uploads``; uploads of no exported book keep
    their ``book_id``.  Returns ``position``, ``old_id``, ``new_id``, ``title``
    and ``n_uploads``, in insertion order or by the field ``order``.
    """
    root = root or run_folder(spark, "book_store")
    docs = _docs(spark, folder)
    new_id = opaque_id(F.col("doc_id"), store_key or uuid.uuid4().hex)
    books = flatten(docs).join(docs.select(F.col("doc_id").alias("id"), new_id.alias("new_id"), "updated_at"), "id")
    overwrite_table(books.withColumnRenamed("id", "old_id"), f"{root}/books")
    books = spark.read.parquet(f"{root}/books")
    ids = books.select(F.col("old_id").alias("book_id"), "new_id")
    moved = read_table(spark, folder, "book_uploads").join(ids, "book_id", "left")
    overwrite_table(moved.withColumn("book_id", F.coalesce("new_id", "book_id")).drop("new_id"), f"{root}/uploads")
    counts = spark.read.parquet(f"{root}/uploads").groupBy(F.col("book_id").alias("new_id")).agg(F.count("*").alias("n"))
    listed = list_records(books.select("old_id", "new_id", "updated_at", *BOOK_FIELDS[:2]), order)
    return listed.join(counts, "new_id", "left").select("position", "old_id", "new_id", "title",
                                                        F.coalesce("n", F.lit(0)).alias("n_uploads"))


def next_high_water_mark(issued: DataFrame, start: int = 0) -> int:
    """The store's last issued id after an insert; ids are never reused."""
    return start + issued.count()


def lookup_books(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct book id named by an upload with its title, flagging misses."""
    keys = read_table(spark, folder, "book_uploads").where(F.col("book_id").isNotNull()).select("book_id").distinct()
    books = read_book_docs(spark, folder).select(F.col("id").alias("book_id"), "title")
    return lookup_keys(books, keys, "book_id").select("book_id", "found", "title")


def book_display_defaults(spark: SparkSession, folder: str, cover: str = DEFAULT_COVER) -> DataFrame:
    return display_values(read_book_docs(spark, folder), cover).select("id", "title", "author_shown", "cover")


def book_list_sorted(spark: SparkSession, folder: str) -> DataFrame:
    return sorted_by_title(read_book_docs(spark, folder)).select("position", "id", "title")


def book_catalog(spark: SparkSession, folder: str, cover: str = DEFAULT_COVER) -> DataFrame:
    """Current catalogue: change log applied, defaults filled, ordered by title."""
    current = flatten(changed_collection(_docs(spark, folder), _changes(spark, folder)), "id", "doc")
    return sorted_by_title(display_values(current, cover)).select("position", "id", "title", "author_shown", "cover")


# ---------------------------------------------------------------- reference SQL (DuckDB) for the defaults

SQL_READ_BOOK_DOCS = """
SELECT doc_id AS id, json_extract_string(doc, '$.title') AS title, json_extract_string(doc, '$.author') AS author,
       json_extract_string(doc, '$.publishedDate') AS "publishedDate",
       json_extract_string(doc, '$.description') AS description, json_extract_string(doc, '$.imageUrl') AS "imageUrl"
FROM book_docs
"""

SQL_DELETE_BOOKS = """
SELECT doc_id AS id FROM book_docs
WHERE doc_id NOT IN (SELECT book_id FROM book_changes WHERE op = 'delete')
"""

SQL_LOOKUP_BOOKS = f"""
SELECT k.book_id, b.id IS NOT NULL AS found, b.title
FROM (SELECT DISTINCT book_id FROM book_uploads WHERE book_id IS NOT NULL) k
LEFT JOIN ({SQL_READ_BOOK_DOCS}) b ON b.id = k.book_id
"""

SQL_BOOK_DISPLAY_DEFAULTS = f"""
SELECT id, title, CASE WHEN author IS NULL OR author = '' THEN 'Unknown' ELSE author END AS author_shown,
       CASE WHEN "imageUrl" IS NULL OR "imageUrl" = '' THEN 'no-cover.png' ELSE "imageUrl" END AS cover
FROM ({SQL_READ_BOOK_DOCS}) b
"""

SQL_BOOK_LIST_SORTED = f"""
SELECT row_number() OVER (ORDER BY title, id) AS position, id, title
FROM ({SQL_READ_BOOK_DOCS}) b WHERE title IS NOT NULL
"""

SQL_INSERT_BOOKS_WITH_IDS = """
SELECT CAST(row_number() OVER (ORDER BY updated_at, doc_id) AS VARCHAR) AS new_id, doc_id
FROM book_docs
"""

_SQL_FIELDS_OF = """
SELECT id, json_extract_string(doc, '$.title') AS title, json_extract_string(doc, '$.author') AS author,
       json_extract_string(doc, '$.publishedDate') AS "publishedDate",
       json_extract_string(doc, '$.description') AS description, json_extract_string(doc, '$.imageUrl') AS "imageUrl"
FROM ({docs}) d
"""

_SQL_AFTER_CHANGE_LOG = """
SELECT doc_id AS id, doc FROM book_docs
WHERE doc_id NOT IN (SELECT book_id FROM book_changes)
UNION ALL
SELECT book_id AS id, last.doc FROM (
  SELECT book_id, arg_max({'op': op, 'doc': doc}, seq) AS last FROM book_changes GROUP BY book_id
) c WHERE last.op = 'set'
"""

SQL_APPLY_BOOK_CHANGES = _SQL_FIELDS_OF.format(docs=_SQL_AFTER_CHANGE_LOG)

SQL_REPLACE_BOOKS = _SQL_FIELDS_OF.format(docs="""
SELECT doc_id AS id, doc FROM book_docs
WHERE doc_id NOT IN (SELECT book_id FROM book_changes WHERE op = 'set')
UNION ALL
SELECT book_id AS id, arg_max({'doc': doc}, seq).doc AS doc FROM book_changes WHERE op = 'set' GROUP BY book_id
""")

SQL_BOOK_CATALOG = """
SELECT row_number() OVER (ORDER BY title, id) AS position, id, title,
       CASE WHEN author IS NULL OR author = '' THEN 'Unknown' ELSE author END AS author_shown,
       CASE WHEN "imageUrl" IS NULL OR "imageUrl" = '' THEN 'no-cover.png' ELSE "imageUrl" END AS cover
FROM (""" + SQL_APPLY_BOOK_CHANGES + """) b WHERE title IS NOT NULL
"""

SQL_BOOK_HISTORY = """
WITH log AS (SELECT DISTINCT seq, op, book_id, doc, changed_at FROM book_changes),
versions AS (
  SELECT d.doc_id AS id, NULL AS from_seq, f.to_seq, NULL AS valid_from, d.doc
  FROM book_docs d LEFT JOIN (SELECT book_id, min(seq) AS to_seq FROM log GROUP BY book_id) f ON f.book_id = d.doc_id
  UNION ALL
  SELECT book_id, seq, to_seq, changed_at, doc
  FROM (SELECT *, lead(seq) OVER (PARTITION BY book_id ORDER BY seq) AS to_seq FROM log) l WHERE op = 'set'
)
SELECT v.id, v.from_seq, v.to_seq, v.valid_from, l.changed_at AS valid_to,
       json_extract_string(v.doc, '$.title') AS title, json_extract_string(v.doc, '$.author') AS author,
       json_extract_string(v.doc, '$.publishedDate') AS "publishedDate",
       json_extract_string(v.doc, '$.description') AS description, json_extract_string(v.doc, '$.imageUrl') AS "imageUrl"
FROM versions v LEFT JOIN log l ON l.seq = v.to_seq
"""
