"""Quote-aware CSV field splitting as Spark column expressions.

Fields follow the common CSV dialect: a delimiter (a comma unless given) separates fields, a field that
starts with a double quote runs to the matching closing quote, a doubled
quote inside it stands for one quote, text after the closing quote is kept
as is, and a quote left open runs to the end of the text.  A quote inside an
unquoted field is an ordinary character.  Splitting stays inside the JVM
(one regular expression per record), so it is vectorised and codegen'd.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A quote and the quoted text after it.  "*+" never goes back, so a long field needs no stack.
_BODY = r'"[^"]*+(?:""[^"]*+)*+'


def _in_pattern(delimiter: str) -> str:
    if len(delimiter) != 1 or delimiter == '"':
        raise ValueError("the delimiter must be one character other than a double quote")
    return delimiter if delimiter.isalnum() else "\\" + delimiter


def _field_pattern(delimiter: str) -> str:
    """One field per match: a quoted field (possibly left open at the end) or an
    unquoted run of non-delimiters, starting at the text start or right after a
    delimiter.  The delimiter is a look-behind, not part of the match, because a
    scan resumes one character after an empty match and would skip a consumed
    delimiter.  (?s) lets quoted fields span line breaks."""
    d = _in_pattern(delimiter)
    return rf'(?s)(?:^|(?<={d}))({_BODY}(?:"[^{d}]*|\z)|[^{d}]*)'


# A quoted field split into its quoted body and the text after the closing quote.
_QUOTED = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)$'


def unquote(field: Column) -> Column:
    """The value of one raw field: quotes removed and doubled quotes undone."""
    body = F.replace(F.regexp_extract(field, _QUOTED, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(body, F.regexp_extract(field, _QUOTED, 2))).otherwise(field)


# A raw field whose quote is never closed (it runs to the end of the record).
_OPEN_QUOTED = rf'(?s)^{_BODY}$'


def _drop_spurious(raw: Column) -> Column:
    n = F.size(raw)
    spurious = (n >= 2) & (F.get(raw, n - 1) == F.lit("")) & F.get(raw, n - 2).rlike(_OPEN_QUOTED)
    return F.transform(F.when(spurious, F.slice(raw, 1, n - 1)).otherwise(raw), unquote)


def csv_fields(record: Column, delimiter: str = ",") -> Column:
    """array<string> of the unquoted fields of one CSV record.

    A quote left open swallows the rest of the record, commas included; the
    scan can still report an empty field after such a trailing comma, which
    is dropped here.  The scan result is bound once through a one-element
    array so the regular expression runs once per record.
    """
    raw = F.regexp_extract_all(record, F.lit(_field_pattern(delimiter)), 1)
    return F.get(F.transform(F.array(raw), _drop_spurious), 0)


def ends_inside_quotes(text: Column, delimiter: str = ",") -> Column:
    """Whether ``text`` ends in a quoted field that is still open; only a quote that starts a field opens one."""
    d = _in_pattern(delimiter)
    return text.rlike(rf'(?s)\A(?:(?:{_BODY}"[^{d}]*+|[^"{d}][^{d}]*+|){d})*+{_BODY}\z')


def field(fields: Column, position: int, pad: str | None = "") -> Column:
    """Field ``position`` (0-based); a missing field becomes ``pad``."""
    value = F.get(fields, position)
    return value if pad is None else F.coalesce(value, F.lit(pad))
