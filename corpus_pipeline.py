"""From raw documents to training sequences: filter, remove near copies, decontaminate, pack.

Each stage takes the documents that the one before it kept and returns those
that it keeps, with the columns of ``documents``; the last returns the pieces of
the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm.decontaminate import drop_contaminated
from tallyloom.llm.ngram_join import keep_one_of_each_group
from tallyloom.llm.packing import packed_pieces
from tallyloom.llm.quality import keep_good_documents
from tallyloom.llm.staging import stage
from tallyloom.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on ``labels``, accepts."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't contain much of an item of ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 1024 ids."""
    return packed_pieces(docs, keep_words=False)  # the workers have other stages to run


STAGES = [
    ("quality classifier", filter_by_quality),
    ("n-gram Jaccard join", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_function in STAGES:
        docs = stage(stage_function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
