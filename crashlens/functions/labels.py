"""Expressions over label and free-text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.schema import LICENSED_TYPES

# White space as in a regular expression's \s: blank, tab, line feed,
# vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def licensed(c: str | Column = "DRVR_LIC_TYPE_ID") -> Column:
    """True when the licence type is a valid licence (exact text)."""
    return col(c).isin(*LICENSED_TYPES)


def strip_ws(c: str | Column) -> Column:
    """Remove white space (blanks, tabs, line breaks) at both ends."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def normalize_label(c: str | Column) -> Column:
    """Trim, collapse inner white space to one blank and upper-case.
    Accents are kept."""
    return F.upper(F.regexp_replace(strip_ws(c), r"\s+", " "))


def is_int32_text(c: str | Column) -> Column:
    """True when the text, trimmed of white space, is an optional sign and
    decimal digits whose value fits a signed 32-bit integer. Null for null."""
    t = strip_ws(c)
    return t.rlike(r"^[+-]?[0-9]+$") & t.try_cast("int").isNotNull()


def converts_to_int32(c: str | Column) -> Column:
    """Null-safe form of :func:`is_int32_text`: null never converts."""
    return F.coalesce(is_int32_text(c), F.lit(False))


def damage_level(c: str | Column) -> Column:
    """Integer right after a leading 'DAMAGED ' (exact case), else null.
    'DAMAGED 7 HIGHEST' is 7, 'DAMAGED 10' is 10, 'damaged 5' is null."""
    digits = F.regexp_extract(col(c), r"^DAMAGED ([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def contains_ci(c: str | Column, text: str) -> Column:
    """Substring test after upper-casing the value (``text`` is upper case)."""
    return F.upper(col(c)).contains(text)


def terms(c: str | Column) -> Column:
    """Array of the maximal runs of Unicode letters or digits, upper-cased."""
    return F.expr(
        f"filter(split(upper({_sql(c)}), '[^\\\\p{{L}}\\\\p{{Nd}}]+'), t -> t != '')"
    )


def _sql(c: str | Column) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("terms() takes a column name")
