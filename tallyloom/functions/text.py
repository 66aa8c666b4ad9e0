"""Text rules: admin search terms and case-insensitive substring matching."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_TERM = re.compile(r'"([^"]*)"|(\S+)')


def search_terms(query: str) -> list[str]:
    """Split a search query on white space; a double-quoted phrase is one term."""
    terms = []
    for quoted, bare in _TERM.findall(query or ""):
        term = quoted if quoted or bare == "" else bare
        if term:
            terms.append(term)
    return terms


def contains_all(text: Column, terms: list[str]) -> Column:
    """True when every term occurs in ``text``, ignoring case; ``%`` and ``_`` stay literal."""
    if not terms:
        return F.lit(True)
    lowered = F.lower(text)
    return reduce(lambda a, b: a & b, [F.contains(lowered, F.lit(t.lower())) for t in terms])
