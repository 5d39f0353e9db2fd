"""Typed parsing of trimmed statement fields; invalid input gives NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DATE_FORMAT = "d/M/yyyy"
AMOUNT_TYPE = "decimal(18,2)"


def parse_code(c: Column) -> Column:
    """Integer code, year or month; NULL unless plain digits that fit an int."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def amount_text(c: Column) -> Column:
    """Blank amount is 0; the decimal comma becomes a point (still text)."""
    return F.when(c == "", F.lit("0")).otherwise(F.replace(c, F.lit(","), F.lit(".")))


def parse_amount(c: Column) -> Column:
    """decimal(18,2) from amount text, rounded half up; NULL unless a plain
    signed decimal number (so ``1.234,56``, ``1e5`` and ``NaN`` are NULL)."""
    text = amount_text(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(AMOUNT_TYPE))


def parse_date(c: Column) -> Column:
    """Real calendar date from day/month/year, padded or not; else NULL."""
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, DATE_FORMAT))


def parse_iso_date(c: Column) -> Column:
    """Real calendar date from ``yyyy-mm-dd``; else NULL."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def parse_grouped_amount(c: Column) -> Column:
    """decimal(18,2) from a number with thousands points and an optional
    decimal comma (``1.234,56`` is 1234.56); else NULL."""
    digits = F.replace(F.replace(c, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(c.rlike(r"^[+-]?[0-9]{1,3}(\.[0-9]{3})+(,[0-9]+)?$"), digits.try_cast(AMOUNT_TYPE))


def decimal_text_value(c: Column) -> Column:
    """Double value of text that reads as a decimal number with optional
    surrounding blanks (used by the column profiles); else NULL.

    Text that starts with neither a blank, a sign nor a digit, as names do, is
    told by its first byte, without the pattern.
    """
    blanks = F.lit(" \t\n\x0b\f\r")
    may_be_number = (c < "!") | ((c >= "+") & (c < ":"))
    return F.when(may_be_number & c.rlike(r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"), F.btrim(c, blanks).try_cast("double"))
