"""Mixing sources to target weights by weighted fair queueing.

Sources are queues that share a budget of words by their weights.  Each shuffled
document has a virtual finish time: its source's words up to its end, divided by
the source's target.  In the order of these times every source advances at its
own pace, so any stretch of the mix holds the sources in their target shares,
and at time 1, where the budget is spent, each has given its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.expressions import whole_row
from tallyloom.llm.staging import broadcast_if_small, stage
from tallyloom.operators.numbering import number_rows
from tallyloom.sources.tables import read_table

# Documents of a source that are put in order by one task.
_BUCKET_ROWS = 10_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   max_repeats: int = 2) -> DataFrame:
    """Add ``target`` to ``sizes``, one row per ``source`` with its ``source_size``.

    The sources, in order of code points with NULL last, take the ``weights`` in
    turn and divide ``share`` times all sizes by them.  A target stops at
    ``max_repeats`` times its source's size; what is left over goes to the
    others by weight.
    """
    turn = F.pmod(F.col("position") - 1, F.lit(len(weights))).cast("int")
    sources = number_rows(sizes, [F.asc_nulls_last("source")]).withColumn(
        "weight", F.get(F.array(*map(F.lit, map(float, weights))), turn)).drop("position")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    most, level = F.col("source_size") * max_repeats, 0.0  # the target of a source of weight 1
    while True:
        above = most <= F.lit(level) * F.col("weight")
        full, weight = sources.agg(F.sum(F.when(above, most)), F.sum(F.when(~above, F.col("weight")))).first()
        if not weight or level == (budget - (full or 0)) / weight:
            break
        level = (budget - (full or 0)) / weight
    target = F.when(above, most).otherwise(F.lit(level) * F.col("weight")).cast("double")
    return sources.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2,
                seed: int = 1) -> DataFrame:
    """The documents in the order of a mix that holds each source in its target share.

    ``docs`` has ``doc_id``, ``source`` and ``size``, its number of words.
    Returns ``doc`` (the whole row), ``source_size``, ``target``, ``place`` (in
    the shuffled source), ``repeat``, ``words`` and ``finish``, range-partitioned
    and sorted by ``finish``.  A document comes up to ``max_repeats`` times;
    ``words`` is what the mix takes of it, all but for the source's last
    document, which is cut at the target.  A document that the mix leaves out
    or that has no words has one row with ``words`` 0, so no row is lost.

    The order is random but fixed by ``seed``, ``doc_id`` and ``size``.  A NULL
    source is a source of its own, a NULL size counts as 0, repeated rows are
    documents of their own.
    """
    size = F.coalesce(F.col("size").cast("long"), F.lit(0))
    rows = docs.select(whole_row(docs).alias("doc"), "source", size.alias("size"),
                       F.xxhash64(F.lit(seed), "doc_id", "size").alias("shuffled"))
    n_buckets = rows.count() // _BUCKET_ROWS + 1
    rows = rows.withColumn("bucket", F.pmod("shuffled", F.lit(n_buckets)))
    buckets = stage(rows.groupBy("source", "bucket").agg(F.sum("size").alias("n"), F.count("*").alias("docs")), "buckets")
    targets = source_targets(buckets.groupBy("source").agg(F.sum("n").alias("source_size")), weights, share, max_repeats)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = buckets.select("source", "bucket", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before")
                                                  for c in ("n", "docs")])
    begins = stage(begins.join(targets, begins["source"].eqNullSafe(targets["source"])).drop(targets["source"]), "begins")

    same = rows["source"].eqNullSafe(begins["source"]) & (rows["bucket"] == begins["bucket"])
    placed = rows.join(broadcast_if_small(begins), same).drop(begins["source"], begins["bucket"])
    order = Window.partitionBy("source", "bucket").orderBy("shuffled", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.select("doc", "size", "source_size", "target", "shuffled",
                           (F.col("docs_before") + F.row_number().over(order)).alias("place"),
                           (F.col("n_before") + F.sum("size").over(order) - F.col("size")).alias("start"))
    repeated = placed.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))).withColumn(
        "start", F.col("start") + F.col("repeat") * F.col("source_size"))
    words = F.greatest(F.lit(0), F.least("size", F.round("target").cast("long") - F.col("start")))
    finish = F.when(F.col("target") > 0, (F.col("start") + F.col("size")) / F.col("target"))
    return (repeated.withColumn("words", words).where("words > 0 or repeat = 0")
            .select("doc", "source_size", "target", "place", "repeat", "words", finish.alias("finish"), "shuffled")
            .repartitionByRange("finish", "shuffled").sortWithinPartitions("finish", "shuffled").drop("shuffled"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all ``documents`` and describe what the mix takes of each.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of its
    source) and ``taken`` (words, repeats counted).
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    docs = stage(read_table(spark, folder, "documents").select("doc_id", "source", words.alias("size")), "word-counts")
    mix = stage(mix_sources(docs), "mix")
    return mix.groupBy("doc.source", "place").agg(
        F.first("doc.doc_id").alias("doc_id"), F.first("doc.size").alias("size"),
        F.first("source_size").alias("source_size"), F.first("target").alias("target"),
        F.sum("words").alias("taken")).drop("source", "place")
