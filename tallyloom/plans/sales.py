"""Daily sales: validate the store feeds, total them per date and product, merge into the report.

Store systems drop one ``store-NNN/yyyy-MM-dd/transactions.csv`` file per day
with the header ``transaction_date,product_id,amount,quantity``.  The feed
lands as rows of (file_path, line_no, line).  A record is valid when it has
exactly four fields, an ISO date, a numeric product id (surrounding spaces
ignored), an amount with at most two decimals and an integer quantity; empty
amount or quantity is NULL.  Invalid records go to a quarantine with the first
failing rule.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions import casts
from tallyloom.functions.csv import csv_fields
from tallyloom.functions.once import with_columns_once
from tallyloom.functions.sketches import estimated_distinct
from tallyloom.operators.changes import merge_summary, merge_upsert
from tallyloom.session import run_folder
from tallyloom.sinks.tables import (append_table, compact_partitions, empty_partitions, overwrite_partitions,
                                    overwrite_table)
from tallyloom.sources.lines import folder_date, is_blank, parent_folder
from tallyloom.sources.tables import read_table

REPORT_KEYS = ["transaction_date", "product_id"]
REPORT_VALUES = ["total_sales", "total_quantity"]
REJECT_ORDER = ["field_count", "transaction_date", "product_id", "amount", "quantity"]
DEFAULT_RUN_DATE = dt.date(2025, 12, 1)
DEFAULT_RUN_DATES = [dt.date(2025, 12, 1), dt.date(2025, 12, 2), dt.date(2025, 12, 3)]


def sales_records(lines: DataFrame) -> DataFrame:
    """Records of feed files: header (line 1) and blank lines removed, fields split.

    Columns: file_path, line_no, line, run_date (folder date), store, and the
    typed candidate values with one error flag per rule.
    """
    recs = lines.where((F.col("line_no") != 1) & ~is_blank(F.col("line")))
    f = csv_fields(F.col("line"))
    recs = recs.select("file_path", "line_no", "line", folder_date(F.col("file_path")).alias("run_date"),
                       parent_folder(F.col("file_path"), 2).alias("store"), f.alias("_f"))
    date_v, date_e = casts.iso_date(F.get("_f", 0))
    pid_text = F.btrim(F.get("_f", 1), F.lit(" "))
    pid_ok = pid_text.rlike(r"^\d+$")
    pid_v = F.when(pid_ok, pid_text.try_cast("bigint"))
    amount_v, amount_e = casts.money_value(F.get("_f", 2))
    qty_v, qty_e = casts.long_value(F.get("_f", 3))
    return with_columns_once(
        recs.select("file_path", "line_no", "line", "run_date", "store", "_f"),
        (F.size("_f") != 4).alias("_bad_field_count"),
        (date_e | date_v.isNull()).alias("_bad_transaction_date"),
        pid_v.isNull().alias("_bad_product_id"),
        amount_e.alias("_bad_amount"), qty_e.alias("_bad_quantity"),
        date_v.alias("transaction_date"), pid_v.alias("product_id"),
        amount_v.alias("amount"), qty_v.alias("quantity")).drop("_f")


def first_reason() -> F.Column:
    """The first rule that a record of ``sales_records`` breaks; NULL for a valid one."""
    reason = F.lit(None).cast("string")
    for rule in reversed(REJECT_ORDER):
        reason = F.when(F.col(f"_bad_{rule}"), F.lit(rule)).otherwise(reason)
    return reason


def split_valid(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid raw rows, rejects with reason) of ``sales_records`` output."""
    flagged = records.withColumn("reason", first_reason())
    valid = flagged.where(F.col("reason").isNull()).select(
        "run_date", "store", "transaction_date", "product_id", "amount", "quantity")
    rejects = flagged.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")
    return valid, rejects


def feed_lines_for_dates(lines: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """Lines of the files whose folder date is one of ``run_dates``.

    The ``contains`` test reaches the Parquet scan as a pushed filter; the
    exact folder-date test follows.
    """
    texts = [d.isoformat() for d in run_dates]
    pushed = F.lit(False)
    for t in texts:
        pushed = pushed | F.col("file_path").contains(f"/{t}/")
    return lines.where(pushed & folder_date(F.col("file_path")).isin(*[F.lit(d) for d in run_dates]))


def daily_totals(raw: DataFrame) -> DataFrame:
    """Exact decimal totals per (transaction_date, product_id), returned as double and bigint.

    A quantity total beyond 64 bits, which only a corrupt file can cause, is
    NULL and leaves all others as they are; ``oversized_totals`` lists them.
    """
    return (raw.groupBy(*REPORT_KEYS)
            .agg(F.sum("amount").cast("double").alias("total_sales"),
                 _exact_quantity().try_cast("bigint").alias("total_quantity")))


def _exact_quantity() -> F.Column:
    return F.sum(F.col("quantity").cast("decimal(20,0)"))


def oversized_totals(raw: DataFrame) -> DataFrame:
    """Dates and products whose total quantity doesn't fit into 64 bits, with the exact total."""
    totals = raw.groupBy(*REPORT_KEYS).agg(_exact_quantity().alias("exact_quantity"))
    return totals.where(F.col("exact_quantity").try_cast("bigint").isNull() & F.col("exact_quantity").isNotNull())


def weekly_trend(raw: DataFrame) -> DataFrame:
    """Each product's sales in the seven days up to every day it was sold, beside the seven days before those.

    Rows are totalled per product and day first, so a window holds one row for
    each day of a product.  Days without sales count as days; a sum without any
    amount is NULL.
    """
    daily = raw.groupBy(*REPORT_KEYS).agg(F.sum("amount").alias("total"))
    days = Window.partitionBy("product_id").orderBy(F.datediff("transaction_date", F.lit("1970-01-01").cast("date")))
    week = [F.sum("total").over(days.rangeBetween(*bounds)).cast("double") for bounds in ((-6, 0), (-13, -7))]
    return daily.select(*REPORT_KEYS, F.col("total").cast("double").alias("total_sales"), week[0].alias("sales_7d"),
                        week[1].alias("prior_7d"))


def product_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The trailing week of every product beside the week before, for every day it was sold."""
    valid, _ = split_valid(sales_records(read_table(spark, folder, "sales_feed_lines")))
    return weekly_trend(valid)


def monthly_report(raw: DataFrame) -> DataFrame:
    """Sales, refunds, range and best-selling product per month and store, and per month of all stores (``store`` NULL).

    Rows are totalled per product first, so a busy store costs one row a product.
    """
    totals = [F.sum("total").alias("total"), F.sum("refund").alias("refund")]
    products = (raw.select(F.trunc("transaction_date", "month").alias("month"), "store", "product_id",
                           F.col("amount").alias("total"), F.when(F.col("amount") < 0, F.col("amount")).alias("refund"))
                .groupBy("month", "store", "product_id").agg(*totals).withColumn("_all", F.lit(False)))
    everywhere = products.groupBy("month", "product_id").agg(*totals).withColumn("_all", F.lit(True))
    rank = F.when(F.col("total").isNotNull(), F.struct(F.col("total"), -F.col("product_id")))  # ties: the smaller id
    return (products.unionByName(everywhere, allowMissingColumns=True).groupBy("month", "store", "_all")
            .agg(F.sum("total").cast("double").alias("total_sales"), F.sum("refund").cast("double").alias("refunds"),
                 F.count("*").alias("n_products"), F.max_by("product_id", rank).alias("best_product")).drop("_all"))


def monthly_store_report(spark: SparkSession, folder: str) -> DataFrame:
    """Head office's monthly report over the whole validated feed."""
    valid, _ = split_valid(sales_records(read_table(spark, folder, "sales_feed_lines")))
    return monthly_report(valid)


def read_sales_day(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Valid typed rows of one run date's files from every store."""
    lines = feed_lines_for_dates(read_table(spark, folder, "sales_feed_lines"), [run_date])
    valid, _ = split_valid(sales_records(lines))
    return valid


def sales_feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every invalid feed record of every date, with the first failing rule."""
    _, rejects = split_valid(sales_records(read_table(spark, folder, "sales_feed_lines")))
    return rejects


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per record date and product over the whole validated feed."""
    valid, _ = split_valid(sales_records(read_table(spark, folder, "sales_feed_lines")))
    return daily_totals(valid)


def _report(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sales_report").select(*REPORT_KEYS, *REPORT_VALUES)


def merge_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report after upserting the full daily aggregate.

    The aggregate is written once (the conflict check and the merge both read
    it), then the merged report table.
    """
    root = run_folder(spark, "sales_report")
    overwrite_table(daily_sales(spark, folder), f"{root}/daily")
    merged = merge_upsert(_report(spark, folder), spark.read.parquet(f"{root}/daily"), REPORT_KEYS, REPORT_VALUES)
    overwrite_table(merged, f"{root}/report")
    return spark.read.parquet(f"{root}/report")


def sales_merge_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per date: report rows the full merge updates, inserts and keeps."""
    return merge_summary(_report(spark, folder), daily_sales(spark, folder), REPORT_KEYS, REPORT_VALUES,
                         by="transaction_date")


def sales_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records filed in another day's folder than their own date."""
    records = sales_records(read_table(spark, folder, "sales_feed_lines"))
    flagged = records.withColumn("reason", first_reason()).where(F.col("reason").isNull())
    return (flagged.where(F.col("transaction_date") != F.col("run_date"))
            .select("file_path", "line_no", "transaction_date", F.col("run_date").alias("folder_date"),
                    F.datediff("run_date", "transaction_date").alias("days_late")))


def approx_daily_distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate of distinct products per date."""
    valid, _ = split_valid(sales_records(read_table(spark, folder, "sales_feed_lines")))
    return valid.groupBy("transaction_date").agg(
        estimated_distinct("product_id").alias("distinct_products"))


def approx_sales_amount_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per date."""
    valid, _ = split_valid(sales_records(read_table(spark, folder, "sales_feed_lines")))
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (valid.where(F.col("amount").isNotNull()).groupBy("transaction_date").agg(q.alias("_q"))
            .select("transaction_date", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def compact_report(report: str, touched: DataFrame, target_bytes: int = 128 << 20) -> DataFrame:
    """Rewrite the ``touched`` dates of the stored report, which many small batches have left in many files.

    Returns per date ``n_rows``, ``total_quantity``, ``files_before`` and ``files_after``.
    """
    spark = touched.sparkSession
    files = compact_partitions(spark, report, "transaction_date", touched, target_bytes)
    rows = spark.read.parquet(report).groupBy("transaction_date").agg(
        F.count("*").alias("n_rows"), F.try_sum("total_quantity").alias("total_quantity"))
    return rows.join(files, "transaction_date")


def run_daily_sales_job(lines: DataFrame, report: DataFrame, run_dates: list[dt.date], root: str) -> DataFrame:
    """The daily job over ``root``: ingest and validate the run dates' files, aggregate, merge.

    Writes ``root/raw`` partitioned by run_date (a rerun date replaces its
    partition), ``root/rejects`` likewise, ``root/runs`` (the dates
    run so far), ``root/daily`` (their aggregate over every raw row loaded so far) and the merged ``root/report``.
    Returns the merged report.
    """
    spark = lines.sparkSession
    valid, rejects = split_valid(sales_records(feed_lines_for_dates(lines, run_dates)))
    rejects = rejects.withColumn("run_date", folder_date(F.col("file_path")))
    for rows, table in ((valid, f"{root}/raw"), (rejects, f"{root}/rejects")):
        empty_partitions(rows, table, "run_date", run_dates)  # a corrected file may leave a date without rows
        overwrite_partitions(rows, table, ["run_date"])
    runs = spark.createDataFrame([(d,) for d in run_dates], "transaction_date date")
    append_table(runs, f"{root}/runs")
    # A late row can belong to a date of an earlier run, so all dates run so far are totalled again.
    runs = spark.read.schema(runs.schema).parquet(f"{root}/runs").distinct()
    raw = spark.read.schema(valid.schema).parquet(f"{root}/raw")
    daily = daily_totals(raw.join(runs, "transaction_date", "left_semi"))
    overwrite_table(daily, f"{root}/daily")
    merged = merge_upsert(report, spark.read.parquet(f"{root}/daily"), REPORT_KEYS, REPORT_VALUES)
    version = f"{root}/report_versions/{uuid.uuid4().hex}"
    overwrite_table(merged, version)
    return spark.read.parquet(version)


def daily_sales_report(spark: SparkSession, folder: str, run_dates: list[dt.date] | None = None) -> DataFrame:
    """The daily job for ``run_dates`` merged into the existing sales report."""
    root = run_folder(spark, "daily_sales_report")
    lines = read_table(spark, folder, "sales_feed_lines")
    return run_daily_sales_job(lines, _report(spark, folder), run_dates or DEFAULT_RUN_DATES, root)


# ---------------------------------------------------------------- reference SQL (DuckDB) for the defaults

# Every record of the feed with its fields (quote-aware: each match is a comma and one field of
# ',' || line), its folder date and store, and the first failing rule.
_SQL_SALES_RECORDS = r"""
WITH rec AS (
  SELECT file_path, line_no, line,
         regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|"(?:[^"]|"")*$|[^,]*)', 1) AS raw
  FROM sales_feed_lines WHERE line_no <> 1 AND trim(line) <> ''
), fields AS (
  SELECT file_path, line_no, line,
         list_transform(raw, lambda x: CASE WHEN starts_with(x, '"')
             THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)"?(.*)$', 1), '""', '"')
                  || regexp_extract(x, '^"((?:[^"]|"")*)"?(.*)$', 2)
             ELSE x END) AS f
  FROM rec
), checked AS (
  SELECT file_path, line_no, line, f,
         TRY_CAST(regexp_extract(file_path, '(?:^|/)(\d{4}-\d{2}-\d{2})/[^/]*$', 1) AS DATE) AS run_date,
         string_split(file_path, '/')[len(string_split(file_path, '/')) - 2] AS store,
         CASE WHEN len(f) <> 4 THEN 'field_count'
              WHEN NOT regexp_full_match(f[1], '\d{4}-\d{2}-\d{2}') OR TRY_CAST(f[1] AS DATE) IS NULL
                THEN 'transaction_date'
              WHEN NOT regexp_full_match(trim(f[2], ' '), '\d+') OR TRY_CAST(trim(f[2], ' ') AS BIGINT) IS NULL
                THEN 'product_id'
              WHEN f[3] <> '' AND (NOT regexp_full_match(f[3], '[+-]?\d+(\.\d{1,2})?')
                                   OR TRY_CAST(f[3] AS DECIMAL(18,2)) IS NULL) THEN 'amount'
              WHEN f[4] <> '' AND (NOT regexp_full_match(f[4], '[+-]?\d+') OR TRY_CAST(f[4] AS BIGINT) IS NULL)
                THEN 'quantity'
         END AS reason
  FROM fields
), valid AS (
  SELECT file_path, line_no, run_date, store, CAST(f[1] AS DATE) AS transaction_date,
         CAST(trim(f[2], ' ') AS BIGINT) AS product_id,
         CASE WHEN f[3] <> '' THEN CAST(f[3] AS DECIMAL(18,2)) END AS amount,
         CASE WHEN f[4] <> '' THEN CAST(f[4] AS BIGINT) END AS quantity
  FROM checked WHERE reason IS NULL
)
"""

_SQL_TOTALS_OF = """
SELECT transaction_date, product_id, CAST(sum(amount) AS DOUBLE) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM ({rows}) r GROUP BY transaction_date, product_id
"""

_SQL_MERGE_INTO_REPORT = """
SELECT t.transaction_date, t.product_id,
       CASE WHEN s.product_id IS NOT NULL THEN s.total_sales ELSE t.total_sales END AS total_sales,
       CASE WHEN s.product_id IS NOT NULL THEN s.total_quantity ELSE t.total_quantity END AS total_quantity
FROM sales_report t LEFT JOIN daily s ON s.transaction_date = t.transaction_date AND s.product_id = t.product_id
UNION ALL
SELECT s.transaction_date, s.product_id, s.total_sales, s.total_quantity FROM daily s
WHERE NOT EXISTS (SELECT 1 FROM sales_report t
                  WHERE t.transaction_date = s.transaction_date AND t.product_id = s.product_id)
"""

SQL_READ_SALES_DAY = _SQL_SALES_RECORDS + """
SELECT run_date, store, transaction_date, product_id, amount, quantity FROM valid
WHERE run_date = DATE '2025-12-01'
"""

SQL_SALES_FEED_REJECTS = _SQL_SALES_RECORDS + """
SELECT file_path, line_no, line, reason FROM checked WHERE reason IS NOT NULL
"""

SQL_DAILY_SALES = _SQL_SALES_RECORDS + _SQL_TOTALS_OF.format(rows="SELECT * FROM valid")

SQL_SALES_LATE_ROWS = _SQL_SALES_RECORDS + """
SELECT file_path, line_no, transaction_date, run_date AS folder_date,
       CAST(run_date - transaction_date AS INTEGER) AS days_late
FROM valid WHERE transaction_date <> run_date
"""

SQL_MERGE_SALES_REPORT = _SQL_SALES_RECORDS + ", daily AS (" + _SQL_TOTALS_OF.format(
    rows="SELECT * FROM valid") + ")" + _SQL_MERGE_INTO_REPORT

SQL_DAILY_SALES_REPORT = _SQL_SALES_RECORDS + ", daily AS (" + _SQL_TOTALS_OF.format(
    rows="SELECT * FROM valid WHERE run_date IN (DATE '2025-12-01', DATE '2025-12-02', DATE '2025-12-03') "
         "AND transaction_date IN (DATE '2025-12-01', DATE '2025-12-02', DATE '2025-12-03')") + ")" + _SQL_MERGE_INTO_REPORT

SQL_SALES_MERGE_SUMMARY = _SQL_SALES_RECORDS + ", daily AS (" + _SQL_TOTALS_OF.format(
    rows="SELECT * FROM valid") + ")" + """
SELECT d.transaction_date,
       (SELECT count(*) FROM sales_report t JOIN daily s USING (transaction_date, product_id)
         WHERE t.transaction_date = d.transaction_date) AS n_updated,
       (SELECT count(*) FROM daily s WHERE s.transaction_date = d.transaction_date AND NOT EXISTS (
          SELECT 1 FROM sales_report t WHERE t.transaction_date = s.transaction_date AND t.product_id = s.product_id))
         AS n_inserted,
       (SELECT count(*) FROM sales_report t WHERE t.transaction_date = d.transaction_date AND NOT EXISTS (
          SELECT 1 FROM daily s WHERE s.transaction_date = t.transaction_date AND s.product_id = t.product_id))
         AS n_kept
FROM (SELECT transaction_date FROM daily UNION SELECT transaction_date FROM sales_report) d
"""

# The exact values at rank ceil(q * n) per date: what the quantile sketch returns while a date holds
# fewer amounts than its accuracy, and within its rank error beyond that.
SQL_APPROX_SALES_AMOUNT_QUANTILES = _SQL_SALES_RECORDS + """
, ranked AS (
  SELECT transaction_date, CAST(amount AS DOUBLE) AS amount,
         row_number() OVER (PARTITION BY transaction_date ORDER BY amount) AS rn,
         count(*) OVER (PARTITION BY transaction_date) AS n
  FROM valid WHERE amount IS NOT NULL
)
SELECT transaction_date,
       min(amount) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50,
       min(amount) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90,
       min(amount) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99
FROM ranked GROUP BY transaction_date
"""

SQL_MONTHLY_STORE_REPORT = _SQL_SALES_RECORDS + """
, sold AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, store, product_id, amount FROM valid
), products AS (
  SELECT month, store, product_id, sum(amount) AS total, sum(amount) FILTER (WHERE amount < 0) AS refund
  FROM (SELECT * FROM sold UNION ALL SELECT month, NULL, product_id, amount FROM sold) s
  GROUP BY month, store, product_id
)
SELECT month, store, CAST(sum(total) AS DOUBLE) AS total_sales, CAST(sum(refund) AS DOUBLE) AS refunds,
       count(*) AS n_products,
       first(product_id ORDER BY total DESC, product_id) FILTER (WHERE total IS NOT NULL) AS best_product
FROM products GROUP BY month, store
"""
