"""Parsing, rounding and guarded arithmetic as Spark column expressions.

All of these stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_number(text: Column) -> Column:
    """Trimmed text read as a number; tokens, blanks, NaN and infinities become NULL."""
    return finite(number_of_trimmed(F.trim(text)))


def number_of_trimmed(t: Column) -> Column:
    """A decimal number; the cast alone would also read ``12d`` and ``0x1p3``."""
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def utc_day(moment: Column) -> Column:
    """The calendar day in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int"))


def finite(value: Column) -> Column:
    """``value`` unless it is NaN or infinite."""
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def round_even(value: Column, digits: int = 2) -> Column:
    """Round half to even, as NumPy and pandas do."""
    return F.bround(value, digits)


def safe_divide(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(num, F.nullif(den, F.lit(0)))


def gated(value: Column, count: Column, minimum: int) -> Column:
    """value when at least ``minimum`` non-null inputs fed it, else NULL (pandas min_periods)."""
    return F.when(count >= minimum, value)


def parse_iso_date(text: Column) -> Column:
    """A real calendar day written yyyy-MM-dd (after trimming), else NULL.

    The pattern check admits only the ISO shape, so the fast date cast (which
    rejects days that do not exist) decides the rest.
    """
    t = F.trim(text)
    return iso_date_of_trimmed(t)


def iso_date_of_trimmed(t: Column) -> Column:
    return F.when(t.rlike(_ISO_DAY), t.try_cast("date"))
