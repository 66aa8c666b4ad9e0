"""Fingerprints of documents from spot signatures.

A signature is a chain of content words that follows a very common word, its
anchor.  Anchors are dense in running prose and rare in menus and other
boilerplate, so the set of a document's signatures follows its prose.  Where a
text goes on without anchors, as lists and other languages do, every word starts
a chain, so that an edit changes only the signatures around it.  Sets are
compared by their Jaccard similarity, which their sizes alone bound from above:
sets of far apart length partitions are told apart without a look inside.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.expressions import let

# Very common words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was were with "
    "au aux avec dans de des du elle en est et il la le les par pas pour que qui sur un une "
    "auf das dem den der die ein eine für ist mit nicht sich sie und von zu "
    "como con del el ella es los las más no para por se su una y"
).split()
# Grouped by first letter, so that a word is compared with a few anchors only.
_ANCHORS = "|".join(f"{letter}(?:{'|'.join(sorted({a[1:] for a in ANCHORS if a[0] == letter}))})"
                    for letter in sorted({a[0] for a in ANCHORS}))
_MARK = "\x01"
# So many content words after an anchor, every word starts a chain until the next one.
_REACH = 10
# Scripts written without spaces; each character counts as a word.
_UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]\p{M}*+)"
# Jaccard similarities below this count as 0.
LEAST_LIKENESS = 0.05


def spot_signatures(text: Column, chain: int = 3) -> Column:
    """The sorted set of a text's signatures as hashes.

    The start of the text and every run of anchors start a chain of the ``chain``
    content words after them.  So does every word before the first anchor or far
    from the last one.  A text shorter than a chain has one signature, of the
    whole text; an empty or NULL text has none.
    """
    words = F.regexp_replace(F.lower(text), _UNSPACED, " $1 ")
    words = F.regexp_replace(F.concat(F.lit(" "), words, F.lit(" ")), r"[^\p{L}\p{M}\p{N}]+", " ")
    # "++" never goes back, so a long run of anchors needs no stack.
    marked = F.regexp_replace(words, rf"(?: (?:{_ANCHORS})(?= ))++ ", " " + _MARK)

    def chains(m: Column) -> Column:
        after_anchors = F.regexp_extract_all(m, F.lit(rf"(?:^ {_MARK}?|{_MARK})(?=([^ ]+(?: [^ ]+){{{chain - 1}}}) )"), 1)
        word = f"[^ {_MARK}]++ "
        stretches = F.regexp_extract_all(m, F.lit(rf"(?:^ |{_MARK}(?:{word}){{{_REACH}}})((?:{word}){{{chain},}}+)"), 1)
        inside = F.regexp_extract_all(F.array_join(stretches, _MARK), F.lit(
            rf"(?<![^ {_MARK}])(?=((?:{word}){{{chain - 1}}}[^ {_MARK}]++) )"), 1)
        return F.concat(after_anchors, inside)

    hashes = F.array_sort(F.array_distinct(F.transform(
        let(marked, chains), lambda c: F.hash(F.replace(c, F.lit(_MARK), F.lit(""))))))
    return F.when(F.coalesce(text, F.lit("")) == "", F.array().cast("array<int>")).otherwise(
        let(hashes, lambda h: F.when(F.size(h) > 0, h).otherwise(F.array(F.hash(text)))))


def fingerprint(signatures: Column) -> Column:
    """A signature set as text: its hashes in order."""
    return F.array_join(signatures.cast("array<string>"), " ")


def length_partition(signatures: Column, least: float = LEAST_LIKENESS) -> Column:
    """Sets whose partitions are two or more apart have a similarity below ``least``."""
    return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1)).cast("double")) / -math.log(least))


def likeness(a: Column, b: Column, least: float = LEAST_LIKENESS) -> Column:
    """Jaccard similarity of two signature sets; 0 below ``least``, 1 for two empty sets."""
    both = F.size(F.array_intersect(a, b)).cast("double")
    exact = let(both, lambda n: n / (F.size(a) + F.size(b) - n))
    exact = let(exact, lambda x: F.when(x >= least, x).otherwise(0.0))
    return (F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0)
            .when((F.size(a) == 0) | (F.size(b) == 0)
                  | (F.abs(length_partition(a, least) - length_partition(b, least)) > 1), 0.0)
            .otherwise(exact))


def fingerprint_edits(edits: DataFrame) -> DataFrame:
    """Fingerprint texts and their edited forms, and say how alike they are.

    ``edits`` has ``doc_id``, ``text``, ``edited`` and ``next_signatures``, the
    ``spot_signatures`` of another document.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, both fingerprints, ``near_edited`` and ``near_next``.
    """
    signed = edits.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        spot_signatures(F.col("text")).alias("own"), spot_signatures(F.col("edited")).alias("other"), "next_signatures")
    return signed.select("doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
                         fingerprint(F.col("other")).alias("edited_fingerprint"),
                         likeness(F.col("own"), F.col("other")).alias("near_edited"),
                         likeness(F.col("own"), F.col("next_signatures")).alias("near_next"))
