"""License notices in documents, found by diagonal voting.

Every pair of neighbouring words of a document is joined to the places where
the pair stands in a license template.  Pairs of one copied notice agree on the
offset between document and template, its diagonal; where words were put in or
left out, the votes go to a diagonal close by.  Each diagonal is verified with
those close by: a span is accepted around the strongest one if they have votes
from enough different places of the template.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.expressions import alphanumeric_words, let
from tallyloom.sources.tables import read_table

# Phrases that count only word for word, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Openings of well-known license notices, with their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

# Pairs of these words alone say nothing about a notice and don't vote for one.
COMMON = {"a", "and", "any", "are", "by", "for", "in", "is", "it", "of", "or", "that", "the", "this", "to", "under",
          "with", "you"}
_SCHEMA = "label string, template int, exact boolean, pair string, at int, voters int"


def _templates() -> list[tuple]:
    """One row for every pair of words that votes for a template."""
    rows = []
    for number, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        words = text.split()
        exact = text in PHRASES
        pairs = [(f"{a} {b}", at) for at, (a, b) in enumerate(zip(words, words[1:]))
                 if exact or not {a, b} <= COMMON]
        rows += [(label, number, exact, pair, at, len(pairs)) for pair, at in pairs]
    return rows


def license_spans(docs: DataFrame, least: float = 0.7, slack: int = 3) -> DataFrame:
    """``docs`` as ``doc_id`` and ``n_words`` with ``spans``, the license phrases and notices in them.

    A span has ``label``, ``exact`` (a phrase, word for word), ``start`` (its
    first word, from 0) and ``found`` (the share of the template's pairs).
    Notices need a share of ``least``; votes count up to ``slack`` words beside
    the strongest diagonal.  A NULL text has no words.  Repeated rows give a row each; other
    columns are ignored.
    """
    spark = docs.sparkSession
    # The last entry of each document, 0, meets a template row of its own, so documents without a hit stay.
    templates = spark.createDataFrame(_templates(), _SCHEMA).withColumn(
        "pair", F.xxhash64(F.get(F.split("pair", " "), F.lit(0)), F.get(F.split("pair", " "), F.lit(1))))
    templates = templates.union(spark.createDataFrame([(None, -1, False, "0", 0, 1)], _SCHEMA).withColumn(
        "pair", F.lit(0).cast("long")))

    pairs = let(alphanumeric_words(F.col("text")), lambda w: F.concat(
        F.transform(w, lambda word, i: F.xxhash64(word, F.get(w, i + 1))), F.array(F.lit(0).cast("long"))))
    hits = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), pairs.alias("pairs"))
            .select("doc_id", "row", (F.size("pairs") - 1).alias("n_words"), F.posexplode("pairs").alias("place", "pair"))
            .join(F.broadcast(templates), "pair"))
    # A template has less than 64 words, so the places that got a vote are the bits of one number.
    votes = hits.groupBy("row", "doc_id", "n_words", "template", "label", "exact", "voters",
                         (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.expr("bit_or(shiftleft(1L, at))").alias("own"))
    near = Window.partitionBy("row", "template").orderBy("diagonal").rangeBetween(-slack, slack)
    votes = votes.withColumn("places", F.when(F.col("exact"), F.col("own")).otherwise(F.bit_or("own").over(near)))
    votes = votes.withColumn("rank", F.struct(F.bit_count("places"), F.bit_count("own"), -F.col("diagonal")))
    votes = votes.withColumn("strongest", F.col("rank") == F.max("rank").over(near))
    share = F.bit_count("places") / F.col("voters")
    accepted = F.when(F.col("exact"), share == 1).otherwise((share >= least) & F.col("strongest"))
    span = F.when(accepted & (F.col("template") >= 0), F.struct(
        "label", "exact", F.greatest("diagonal", F.lit(0)).cast("long").alias("start"), share.alias("found")))
    return votes.groupBy("row", "doc_id", "n_words").agg(F.collect_list(span).alias("spans")).drop("row")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of all ``documents``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    phrases found word for word, ``labels`` adds the notices, and ``score`` is
    the largest share of a template that was found.
    """
    exact = F.filter("spans", lambda s: s["exact"])

    def labels(spans: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    starts = F.transform(exact, lambda s: s["start"])
    return license_spans(read_table(spark, folder, "documents")).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["found"])), F.lit(0.0)).alias("score"))
