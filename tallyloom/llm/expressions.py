"""Column expressions over texts and their words that stay inside the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Everything in ASCII but letters and digits separates words; characters beyond ASCII belong to them.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def alphanumeric_words(text: Column) -> Column:
    """The words of a text in order, A-Z lower-cased; none for NULL."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS), "")


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` in one, whatever their names."""
    return F.struct(*["`" + name.replace("`", "``") + "`" for name in df.columns])
