"""File names: extensions and storage-safe object names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.times import utc_text

# White space as Python's str.split() sees it among ASCII characters.
_ASCII_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F ]+"


def extension(filename: Column) -> Column:
    """Text after the last dot of the last path part, '' when that dot is the part's first character or absent."""
    part = F.regexp_extract(filename, r"(?s)([^/]*)$", 1)
    return F.regexp_extract(part, r"(?s)^.+\.([^.]*)$", 1)


def _fold(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else
                     unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii"))


def ascii_fold(names: Column) -> Column:
    """Unicode NFKD decomposition with the non-ASCII remainder dropped (accents fall away).

    Spark has no Unicode normalisation built in, so this one step runs as an
    Arrow-batched pandas UDF.
    """
    return F.pandas_udf(_fold, "string")(names)


def secure_name(filename: Column) -> Column:
    """Storage-safe file name: ASCII only, separators and spaces become '_', only [A-Za-z0-9_.-] kept,
    leading and trailing '.' and '_' stripped."""
    folded = ascii_fold(filename)
    spaced = F.translate(folded, "/\\", "  ")
    joined = F.regexp_replace(F.regexp_replace(spaced, f"^{_ASCII_SPACE}|{_ASCII_SPACE}$", ""), _ASCII_SPACE, "_")
    kept = F.regexp_replace(joined, r"[^A-Za-z0-9_.\-]", "")
    return F.regexp_replace(kept, r"^[._]+|[._]+$", "")


def timestamped_name(clean: Column, ts: Column) -> Column:
    """``stem-yyyy-MM-dd-HHmmss.ext`` from a cleaned name (split at its last dot) and a UTC time."""
    stem = F.regexp_extract(clean, r"^(.*)\.([^.]*)$", 1)
    ext = F.regexp_extract(clean, r"^(.*)\.([^.]*)$", 2)
    return F.concat(stem, F.lit("-"), utc_text(ts, "yyyy-MM-dd-HHmmss"), F.lit("."), ext)
