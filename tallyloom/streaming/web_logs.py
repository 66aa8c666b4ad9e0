"""Web-log files loaded into the typed log table as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.plans.web_logs import accepted_logs, classify_json_lines
from tallyloom.sinks.tables import write_batch
from tallyloom.streaming.files import stream_lines
from tallyloom.streaming.runner import run_stream


def stream_web_logs(spark: SparkSession, source: str, table: str, rejects: str, checkpoint: str,
                    trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Append accepted lines of each new file to ``table``; rejected lines to ``rejects`` with a reason."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify_json_lines(batch).persist()
        write_batch(accepted_logs(classified), table, batch_id)
        write_batch(classified.where(F.col("reason").isNotNull()).select("file_name", "line", "reason"),
                    rejects, batch_id)
        classified.unpersist()
    return run_stream(stream_lines(spark, source, "*.json", max_files_per_trigger), handle, checkpoint, trigger)
