"""Splitting and typing CSV text lines with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelens.functions.columns import as_column

# One field and its closing comma: a double-quoted field (which may hold
# commas and doubled quotes) or any run of characters other than a comma.
# Quantifiers are possessive so long fields do not backtrack.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_QUOTED = r'^"([\s\S]*)"$'


def clean_line(line) -> Column:
    """Drop one trailing carriage return, then a leading byte-order mark,
    then a trailing end-of-file byte (0x1A)."""
    c = as_column(line)
    c = F.regexp_replace(c, r"\r\z", "")
    c = F.regexp_replace(c, r"^\x{FEFF}", "")
    return F.regexp_replace(c, r"\x{1A}\z", "")


def split_fields(line) -> Column:
    """The raw fields of a comma-separated line, quotes still on."""
    return F.regexp_extract_all(F.concat(as_column(line), F.lit(",")), F.lit(FIELD_PATTERN), 1)


def unquote(field) -> Column:
    """A field's text: outer double quotes removed and doubled quotes
    undone; an unquoted field is returned as is."""
    c = as_column(field)
    inner = F.regexp_replace(F.regexp_extract(c, _QUOTED, 1), '""', '"')
    return F.when(c.rlike(_QUOTED), inner).otherwise(c)
