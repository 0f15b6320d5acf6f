"""Text cleaning and typing for all-string answer columns, as JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: TAB..CR, SPACE, NEL,
# NO-BREAK SPACE, OGHAM SPACE MARK, EN QUAD..HAIR SPACE, LINE SEPARATOR,
# PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL SPACE,
# IDEOGRAPHIC SPACE. Zero-width space (U+200B) is not among them.
WHITE_SPACE_CLASS = (r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# A decimal number after trimming: digits with an optional fraction and sign.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def ws_trim(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def ws_collapse(c: Column) -> Column:
    """Replace every run of Unicode white space with one space, then trim."""
    return F.trim(F.regexp_replace(c, f"{WHITE_SPACE_CLASS}+", " "))


def norm_type(c: Column) -> Column:
    """Answer type trimmed and lower-cased (``' Score'`` -> ``'score'``)."""
    return F.lower(ws_trim(c))


def decimal_or_null(c: Column) -> Column:
    """Trimmed text read as a decimal number, NULL when it is not one."""
    t = ws_trim(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def numeric_score(type_col: Column, value_col: Column) -> Column:
    """The score of a ``score`` answer whose value reads as a number, else NULL."""
    return F.when(norm_type(type_col) == "score", decimal_or_null(value_col))


def is_blank(c: Column) -> Column:
    """NULL, or empty after trimming white space."""
    return c.isNull() | (ws_trim(c) == "")


def parse_db_time(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a UTC timestamp, NULL when it does not fit."""
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
                  F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))


def split_choices(c: Column) -> Column:
    """Comma list of option ids -> array of trimmed, non-empty parts in order."""
    parts = F.transform(F.split(c, ","), lambda p: ws_trim(p))
    return F.filter(parts, lambda p: p != "")
