"""Choice counters kept current from the vote request stream.

Each micro-batch is reduced to accepted counts per choice (pre-aggregated, so
a popular question costs a few rows) and its rejects; both are written under
the batch id.  Counters are the stored votes plus the sum over all batches,
so a replayed batch, which overwrites its own folder, adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.plans import polls
from tallyloom.plans.polls import accepted_counts, apply_votes, vote_outcomes
from tallyloom.session import run_folder
from tallyloom.sinks.tables import overwrite_table, read_batches, write_batch
from tallyloom.sources.tables import read_table, stream_table
from tallyloom.streaming.runner import run_stream


def count_votes_stream(votes: DataFrame, questions: DataFrame, choices: DataFrame, root: str,
                       trigger: dict | None = None):
    """Write per-batch accepted counts to ``root/counts`` and rejects to ``root/rejects``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(accepted_counts(batch, questions, choices), f"{root}/counts", batch_id)
        rejects = vote_outcomes(batch, questions, choices).where(F.col("reason").isNotNull())
        write_batch(rejects.select("question_id", "choice_id", "voted_at", "reason"), f"{root}/rejects", batch_id)
    return run_stream(votes, handle, f"{root}/_checkpoint", trigger)


def current_counters(spark: SparkSession, choices: DataFrame, root: str) -> DataFrame:
    """Stored votes plus every batch's accepted requests."""
    counts = read_batches(spark, f"{root}/counts", schema="id bigint, n bigint, batch_id bigint")
    return apply_votes(choices, counts.groupBy("id").agg(F.sum("n").alias("n")))


def stream_vote_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counters after the whole vote stream; the counters table is written."""
    root = run_folder(spark, "vote_stream")
    questions = read_table(spark, folder, "poll_questions")
    choices = read_table(spark, folder, "poll_choices")
    count_votes_stream(stream_table(spark, folder, "poll_votes"), questions, choices, root)
    overwrite_table(current_counters(spark, choices, root), f"{root}/choices")
    return spark.read.parquet(f"{root}/choices")

# After the whole stream the counters equal the batch vote count.
SQL_STREAM_VOTE_COUNTS = polls.SQL_RECORD_VOTES
