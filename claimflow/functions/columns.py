"""Reusable column expressions.

All are compositions of built-in Spark SQL functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, as text trimming in Python strips it.
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(col: Column | str) -> Column:
    """Remove white space around a text value."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def integer_code(text: Column) -> Column:
    """Text code to BIGINT: trimmed, leading zeros ignored, empty text null.

    Text that is not an integer also yields null; pair with
    :func:`is_bad_integer_code` to quarantine such values.
    """
    trimmed = strip_space(text)
    return F.when(trimmed == "", F.lit(None).cast("bigint")).otherwise(trimmed.try_cast("bigint"))


def is_bad_integer_code(text: Column) -> Column:
    """True where non-empty text is not a valid BIGINT."""
    trimmed = strip_space(text)
    return (trimmed != "") & trimmed.try_cast("bigint").isNull()


def line_amount(quantity: str = "quantity", price: str = "price") -> Column:
    """Billed amount of one line: quantity times unit price (null if either is)."""
    return F.col(quantity).cast("decimal(20,0)") * F.col(price)


def money_total(amount: Column) -> Column:
    """Sum of money as DECIMAL(38,2); null when no value adds."""
    return F.sum(amount).cast("decimal(38,2)")


def month_start(date: str | Column) -> Column:
    """First day of the date's calendar month (null for a null date)."""
    return F.trunc(F.col(date) if isinstance(date, str) else date, "month")


def weekday_from_monday(date: str | Column) -> Column:
    """Day of week with Monday 0 to Sunday 6."""
    return F.weekday(F.col(date) if isinstance(date, str) else date)


def as_timestamp(col: str | Column, fmt: str | None = None, text: bool = True) -> Column:
    """Coerce a date-like column to TIMESTAMP_NTZ.

    Text is parsed (ISO by default, or with ``fmt``); with ANSI mode on, text
    that does not parse fails the job instead of becoming null.  Dates and
    timestamps are cast.  ``text=False`` skips parsing for typed columns.
    """
    c = F.col(col) if isinstance(col, str) else col
    if not text:
        return c.cast("timestamp_ntz")
    return F.to_timestamp_ntz(c, F.lit(fmt)) if fmt else F.to_timestamp_ntz(c)
