"""tallyloom: ingestion, validation and table maintenance on Spark.

The library turns raw CSV and JSON files, document exports and message
streams into typed, validated tables and keeps reports current.  Every
operator is a plain function from DataFrames to DataFrames, so operators
compose with ``DataFrame.transform`` and run unchanged in batch jobs and
inside Structured Streaming ``foreachBatch`` sinks.
"""

__all__ = ["session"]
