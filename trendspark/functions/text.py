"""String expressions: file slugs, keyword lists and integer fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from list items and numeric fields: ASCII white space
# and the non-breaking space.
_WS = "[\\s\\u00a0]"
SIGNED_INT_PATTERN = f"^{_WS}*([+-]?[0-9]+){_WS}*$"
DIGITS_PATTERN = "^[0-9]+$"


def strip_ws(s: Column) -> Column:
    """Remove leading and trailing white space (non-breaking space included)."""
    return F.regexp_replace(s, f"^{_WS}+|{_WS}+$", "")


def keyword_slug(keyword: Column) -> Column:
    """Trend file name of a keyword: lower case, ASCII space and '-' as '_', plus '.csv'."""
    return F.concat(F.translate(F.lower(keyword), " -", "__"), F.lit(".csv"))


def slug_keyword(file_name: Column) -> Column:
    """Keyword a file name stands for: one trailing '.csv' off, '_' as space (case kept)."""
    return F.translate(F.regexp_replace(file_name, "\\.csv$", ""), "_", " ")


def split_items(text: Column) -> Column:
    """A comma list as an array of trimmed, non-empty items (order and repeats kept)."""
    items = F.transform(F.split(text, ","), strip_ws)
    return F.filter(items, lambda x: x != F.lit(""))


def signed_int(text: Column) -> Column:
    """Integer value of an optionally signed, white-space padded digit string, else null."""
    digits = F.regexp_extract(text, SIGNED_INT_PATTERN, 1)
    return F.when(text.rlike(SIGNED_INT_PATTERN), digits.try_cast("int"))


def digits_int(text: Column) -> Column:
    """Integer value of a plain ASCII digit string (no sign, no spaces), else null."""
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("int"))


def keyword_key(keyword: Column) -> Column:
    """Case- and space-folded form of a keyword: trimmed, inner white space runs as one
    space, lower case."""
    return F.lower(F.regexp_replace(strip_ws(keyword), f"{_WS}+", " "))
