"""Text helpers: white-space handling and CSV field splitting without a Python parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after its separator: a quoted field with doubled quotes inside, or a
# run of non-comma characters.  Blanks before a field are skipped.  Lines get a
# leading comma, so the first field has a separator like every other.  Runs are possessive:
# the matcher then loops over a long field instead of recursing into it.
CSV_FIELD_PATTERN = r',\s*("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def strip_ws(c: Column) -> Column:
    """Trim white space (spaces, tabs, line ends) at both ends."""
    return F.trim(c, F.lit(" \t\n\v\f\r"))


def is_blank(c: Column) -> Column:
    """True for an empty or white-space-only string."""
    return c.rlike(r"^\s*$")


def collapse_ws(c: Column) -> Column:
    """Turn every run of white space into one space, then drop the spaces left at
    either end (the same as trimming first, with one pattern instead of two)."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def csv_raw_fields(line: Column) -> Column:
    """Split one CSV line into raw fields, honouring quotes; quotes are kept.  Most lines have
    none and need no pattern."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ","))


def csv_field_value(raw: Column) -> Column:
    """Value of a raw field: a quoted field loses its quotes and its doubled quotes
    are undone; an unquoted field is trimmed.  Empty values become null."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(strip_ws(raw))
    return F.nullif(value, F.lit(""))


def is_empty_field(raw: Column) -> Column:
    """True where :func:`csv_field_value` is null: for a missing field, white space or ``""``."""
    return raw.isNull() | (raw == '""') | (F.ltrim(raw, F.lit(" \t\n\v\f\r")) == "")
