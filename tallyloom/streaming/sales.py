"""The sales report kept current as store feed files arrive.

Each micro-batch appends its valid raw rows (partitioned by batch and
transaction date) and its rejects.  For the transaction dates the batch
touches, totals are recomputed from every raw row loaded so far (partition
pruning reads only those dates) and merged into those dates' report
partitions, which are swapped in by dynamic partition overwrite after being
staged.  Merging full totals into an already-merged partition gives the same
rows as merging them into the original, so replays and any batch split end
in the same report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.changes import merge_upsert
from tallyloom.plans.sales import REPORT_KEYS, REPORT_VALUES, daily_totals, first_reason, sales_records, split_valid
from tallyloom.sinks.tables import overwrite_partitions, overwrite_table, path_exists, write_batch
from tallyloom.sources.files import number_lines
from tallyloom.streaming.files import stream_lines
from tallyloom.streaming.runner import run_stream

RAW_SCHEMA = ("run_date date, store string, product_id bigint, amount decimal(18,2), quantity bigint, "
              "batch_id bigint, transaction_date date")


def seed_report(report: DataFrame, target: str) -> None:
    """Write the existing report as the date-partitioned report table, once; an interrupted write is done again."""
    if not path_exists(report.sparkSession, f"{target}/_SUCCESS"):
        overwrite_table(report.select(*REPORT_KEYS, *REPORT_VALUES), target, partition_by=["transaction_date"])


def stream_sales_feed(spark: SparkSession, source: str, report: DataFrame, root: str,
                      trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Run the feed stream over ``source``; tables live under ``root`` (raw, rejects, report)."""
    seed_report(report, f"{root}/report")

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = sales_records(number_lines(batch, "file_path"))
        # Files are read and checked once for both tables; valid records go on without their text.
        records = records.withColumn("line", F.when(first_reason().isNotNull(), F.col("line"))).persist()
        valid, rejects = split_valid(records)
        # Rows of a date meet before they are written, so that a date gets few files however many shops there are.
        (valid.hint("rebalance", "transaction_date").write.mode("overwrite").partitionBy("transaction_date")
         .parquet(f"{root}/raw/batch_id={batch_id}"))
        write_batch(rejects.hint("rebalance"), f"{root}/rejects", batch_id)
        dates = [r.transaction_date for r in valid.select("transaction_date").distinct().collect()]
        records.unpersist()
        if not dates:
            return
        touched = [F.lit(d) for d in dates]
        raw = spark.read.schema(RAW_SCHEMA).option("basePath", f"{root}/raw").parquet(f"{root}/raw")
        staged = f"{root}/report_staging/batch_id={batch_id}"
        # A finished staging copy means that the swap below was interrupted: the report may lack rows, the copy has all.
        if not path_exists(spark, f"{staged}/_SUCCESS"):
            totals = daily_totals(raw.where(F.col("transaction_date").isin(*touched)))
            # with a schema, as a new shop's report has no file yet
            current = spark.read.schema(report.select(*REPORT_KEYS, *REPORT_VALUES).schema).parquet(f"{root}/report").where(F.col("transaction_date").isin(*touched))
            # totals come from a grouping on the report keys, so no two of them can match one report row
            overwrite_table(merge_upsert(current, totals, REPORT_KEYS, REPORT_VALUES, check=False), staged)
        overwrite_partitions(spark.read.parquet(staged).select(*REPORT_KEYS, *REPORT_VALUES), f"{root}/report",
                             ["transaction_date"])
    files = stream_lines(spark, source, "*.csv", max_files_per_trigger)
    return run_stream(files, handle, f"{root}/_checkpoint", trigger)
