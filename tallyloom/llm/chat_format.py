"""Conversations as training text that a parser reads back exactly.

A turn is written as ``[INST]role[/INST]text</s>``.  Each turn is parsed again
as soon as it is rendered; if the parser doesn't return it as it was, because
it contains one of the template's control strings, those are escaped by a
backslash after their first character, which the reader takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.expressions import let

_TURN = r"(?s)\[INST\](.*?)\[/INST\](.*?)</s>"
_CONTROL = r"([\[<])(\\*(?:/?INST\]|/s>))"
_ESCAPED = r"([\[<])\\(\\*(?:/?INST\]|/s>))"


def escape(text: Column) -> Column:
    """``text`` with a backslash more in each control string, so that none is left; ``unescape`` undoes it."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit("[INST]"), role, F.lit("[/INST]"), text, F.lit("</s>"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation in order: ``role`` and ``text``."""
    return F.transform(
        F.arrays_zip(F.regexp_extract_all(formatted, F.lit(_TURN), 1).alias("r"),
                     F.regexp_extract_all(formatted, F.lit(_TURN), 2).alias("t")),
        lambda x: F.struct(unescape(x["r"]).alias("role"), unescape(x["t"]).alias("text")))


def masked_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return let(formatted.cast("binary"), lambda data: F.array_join(F.transform(
        loss, lambda span: unescape(F.substring(data, span["start"] + 1, span["length"]).cast("string"))), ""))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation: ``conv_id``, ``formatted``, ``loss``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; NULL roles and
    texts count as empty.  Turns are ordered by ``turn`` (NULL first), equal
    ones by role and text; repeated rows are kept; turns without ``conv_id``
    form one conversation; other columns are ignored.  ``loss`` holds the spans
    (``start`` and ``length`` in UTF-8 bytes) of the assistant's texts, on which
    a model is trained.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    source = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = _render(F.col("role"), F.col("text"))
    same = parse_turns(plain) == F.array(F.struct("role", "text"))
    source = source.withColumn("as_is", same)
    safe_role = F.when(F.col("as_is"), F.col("role")).otherwise(escape(F.col("role")))
    safe_text = F.when(F.col("as_is"), F.col("text")).otherwise(escape(F.col("text")))
    rendered = source.select("conv_id", "turn", "role", "text", _render(safe_role, safe_text).alias("rendered"),
                             F.octet_length(safe_text).cast("long").alias("length"))
    upto = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = rendered.withColumn("end", F.sum(F.octet_length("rendered").cast("long")).over(upto))
    start = F.col("end") - F.octet_length(F.lit("</s>")) - F.col("length")
    pieces = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "end", "rendered", F.when(F.col("role") == "assistant", F.struct(
            start.cast("int").alias("start"), F.col("length").cast("int").alias("length"))).alias("loss")))).alias("p"))
    return pieces.select("conv_id", F.array_join(F.transform("p", lambda p: p["rendered"]), "").alias("formatted"),
                         F.array_compact(F.transform("p", lambda p: p["loss"])).alias("loss"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Describe formatted conversations as a reader finds them.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of every turn's role,
    line break, text, line break), ``loss_chars`` and ``loss_sha256`` (of the
    text under the loss mask) and ``formatted_chars``.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    found = formatted.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                             parse_turns(F.col("formatted")).alias("turns"),
                             masked_text(F.col("formatted"), F.col("loss")).alias("masked"))
    return found.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                        F.length("masked").cast("long").alias("loss_chars"),
                        F.sha2(F.col("masked").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
