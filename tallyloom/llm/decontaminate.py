"""Finding passages of benchmark items in training documents.

The items' windows of words are a hash set inside the plan: buckets of (hash,
item, place).  Each document's windows are hashed, looked up in their bucket
and compared word for word, all within the document's own row, so no document
is shuffled.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.expressions import alphanumeric_words, let, whole_row
from tallyloom.sources.tables import read_table

# Benchmark words in one hash set, a few MB in the plan; a larger benchmark is searched for in several sets.
MAX_WORDS_IN_SET = 100_000
_SPANS = "array<struct<place:int,length:int,item:string>>"


def _window_hash(words: Column, place: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(words, place + k) for k in range(length)])


def _window_hashes(words: Column, length: int) -> Column:
    """Hashes of all windows of ``length`` words, by place."""
    count = F.size(words) - length + 1
    return F.when(count > 0, F.transform(F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1),
                                         lambda i: _window_hash(words, i, length))).otherwise(
        F.array().cast("array<bigint>"))


def _spans(words: Column, items: list, length: int) -> Column:
    """Places of ``words`` where a window of ``length`` words of an item stands."""
    size = 1 << max(4, sum(len(item["hashes"]) for item in items).bit_length())
    buckets: list[list] = [[] for _ in range(size)]
    for number, item in enumerate(items):
        for place, value in enumerate(item["hashes"]):
            buckets[value & (size - 1)].append({"h": value, "n": number, "p": place})
    table = F.from_json(F.lit(json.dumps(buckets)), "array<array<struct<h:bigint,n:int,p:int>>>")
    texts = F.from_json(F.lit(json.dumps([[item["item"], *item["words"]] for item in items])), "array<array<string>>")

    def bucket(value: Column) -> Column:
        return F.get(table, value.bitwiseAND(F.lit(size - 1)).cast("int"))

    def verified(place: Column, value: Column) -> Column:
        same = F.filter(bucket(value), lambda e: (e["h"] == value) & (
            F.slice(words, place + 1, length) == F.slice(F.get(texts, e["n"]), e["p"] + 2, length)))
        return F.transform(same, lambda e: F.struct(
            place.alias("place"), F.lit(length).alias("length"), F.get(F.get(texts, e["n"]), F.lit(0)).alias("item")))

    def search(hashes: Column) -> Column:
        found = F.array_compact(F.transform(
            hashes, lambda value, i: F.when(F.exists(bucket(value), lambda e: e["h"] == value), i)))
        return F.flatten(F.transform(found, lambda i: verified(i, F.get(hashes, i)))).cast(_SPANS)

    return let(_window_hashes(words, length), search)


def find_benchmark_spans(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """``docs`` plus ``n_words`` and ``spans``: where windows of benchmark items stand.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  A window is ``width`` consecutive words of an item, or a
    shorter item as a whole; an item without words (or a NULL text) has none.
    A span has ``place`` (its first word, from 0), ``length`` and ``item`` (its
    id as text, empty for NULL).  All rows and columns of ``docs`` are kept,
    and a NULL text has no words; the columns ``n_words`` and ``spans`` are
    replaced if ``docs`` has them.
    """
    words = alphanumeric_words(F.col("text"))
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words.alias("words"))
    items = (items.where(F.size("words") > 0).distinct()
             .withColumn("length", F.least(F.size("words"), F.lit(width))))
    # Hashed by the same expressions as the documents, one window length at a time.
    lengths = [r["length"] for r in items.select("length").distinct().orderBy("length").collect()]
    found = docs.withColumn("spans", F.array().cast(_SPANS))
    for length in lengths:
        hashed = items.where(F.col("length") == length).withColumn("hashes", _window_hashes(F.col("words"), length))
        block, held = [], 0
        for item in hashed.orderBy("item", "words").toLocalIterator():
            block.append(item)
            held += len(item["words"])
            if held >= MAX_WORDS_IN_SET:
                found, block, held = _search(found, block, length), [], 0
        found = _search(found, block, length) if block else found
    return found.withColumn("n_words", F.size(words))


def _search(docs: DataFrame, items: list, length: int) -> DataFrame:
    spans = let(alphanumeric_words(F.col("text")), lambda w: _spans(w, items, length))
    return docs.withColumn("spans", F.concat("spans", spans))


def words_hit(spans: Column) -> Column:
    """How many words lie inside any of the spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(seen: Column, span: Column) -> Column:
        end = span["place"] + span["length"]
        return F.struct(F.greatest(seen["end"], end).alias("end"),
                        (seen["n"] + F.greatest(F.lit(0), end - F.greatest(seen["end"], span["place"]))).alias("n"))

    return F.aggregate(F.array_sort(spans), start, add, lambda seen: seen["n"]).cast("long")


def contamination(docs: DataFrame, benchmark: DataFrame, percent: int = 5) -> DataFrame:
    """``docs`` plus ``n_words``, ``spans``, ``n_hit`` and ``contaminated``.

    A document is contaminated if at least ``percent`` of its words lie in spans.
    """
    found = find_benchmark_spans(docs, benchmark).withColumn("n_hit", words_hit(F.col("spans")))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones, with all their columns.

    NULL and empty texts have no words and stay; repeated rows are judged each.
    """
    rows = docs.select(whole_row(docs).alias("row"), "text")
    return contamination(rows, benchmark).where(~F.col("contaminated")).select("row.*")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of all ``documents`` by the items of ``benchmark``.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``
    (of the sorted ids, joined by commas) and ``contaminated``.
    """
    found = contamination(read_table(spark, folder, "documents").select("doc_id", "text"),
                          read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("spans", lambda s: s["item"])))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), "n_hit",
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
